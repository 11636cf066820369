"""Tests that task code is pickled by value, so executors do not need the library installed."""

import io
import pickle

import pytest
from pyspark import cloudpickle

from chargelake.llm import (
    decontamination,
    html_extraction,
    pii,
    secret_scan,
    simhash,
    suffix_dedup,
)


class LibraryFreeUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "chargelake"
        ), f"{module}.{name} would have to be installed"
        return super().find_class(module, name)


@pytest.mark.parametrize(
    "operator",
    [
        decontamination.flag_contaminated,
        html_extraction.extract_main_text,
        pii.scan_pii,
        secret_scan.scan_secrets,
        simhash.near_duplicates,
        suffix_dedup.remove_repeats,
    ],
)
def test_operator_dependencies_are_pickled_by_value(operator):
    LibraryFreeUnpickler(io.BytesIO(cloudpickle.dumps(operator))).load()
