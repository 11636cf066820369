"""Readers and writers for input directories, JSON directory trees and lakehouse tables."""
