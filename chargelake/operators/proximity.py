"""Exact spherical distance searches that avoid all-pairs comparisons in dense areas.

The index is a Hilbert-packed R-tree (Kamel and Faloutsos, "On Packing R-trees", 1993). Points are
sorted along a Hilbert curve and packed bottom-up with a fanout of 32, so nodes are evenly filled
regardless of spatial skew. Each level is a DataFrame of bounding boxes. A search joins its probes
(query points) to each level in turn, pruning nodes that cannot contain a match. Levels whose
measured size is small enough are broadcast. The rest use a shuffle join, except for hot nodes:
these are detected up front by counting probes, and their probes stay distributed across tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, first

from chargelake.functions.sphere import (
    AXES,
    km_to_chord_length,
    great_circle_km_sql,
    squared_chord_sql,
    unit_vector_sql,
)
from chargelake.operators.curve import with_curve_position
from chargelake.operators.hot_keys import look_up_with_staging
from chargelake.operators.numbering import number_rows
from chargelake.operators.parallel import repartition_by_workload
from chargelake.operators.staging import Measured, stage_with_metrics

# Nodes use heap numbering: the root is node 1, and shifting a node's number right by five bits gives its
# parent. At every level, a row holds the parent's number in `node` and its own attributes in the `entry` struct.
_GROUP_BITS = 5

# Distances in kilometres are compared at this precision to ignore floating-point noise.
_KM_DECIMALS = 9
_CHORD_TOLERANCE = 1e-12


def _sum_of_squares_sql(term_template: str) -> str:
    return (
        "("
        + " + ".join(f"pow({term_template.format(axis=axis)}, 2)" for axis in AXES)
        + ")"
    )


# Squared chord distances from the probe to a point (or a node's representative point) and to the
# nearest and farthest points of a node's bounding box, followed by the box's squared diagonal.
_POINT_SQUARED_CHORD = squared_chord_sql("entry.", "probe_")
_BOX_MIN_SQUARED_CHORD = _sum_of_squares_sql(
    "greatest(entry.low_{axis} - probe_{axis}, probe_{axis} - entry.high_{axis}, 0D)"
)
_BOX_MAX_SQUARED_CHORD = _sum_of_squares_sql(
    "greatest(probe_{axis} - entry.low_{axis}, entry.high_{axis} - probe_{axis})"
)
_BOX_SQUARED_DIAGONAL = _sum_of_squares_sql("entry.high_{axis} - entry.low_{axis}")


@dataclass(frozen=True)
class _IndexLevel:
    """The nodes at one height above the leaves, and their smallest bounding box diagonal."""

    height: int
    groups: Measured
    narrowest: float


@dataclass(frozen=True)
class RadiusMatches:
    """Radius search results. Each match appears exactly once, either through a covered node or individually.

    Attributes:
        groups: the probe columns with each `node` that lies entirely within the radius.
        members: one row per `node` and `point` it contains.
        others: the probe columns with each remaining `point` within the radius.
    """

    groups: DataFrame
    members: DataFrame
    others: DataFrame


@dataclass(frozen=True)
class PointIndex:
    """A spatial index for radius and nearest-neighbour searches.

    Both points and probes are DataFrames with an integer `id`, `latitude` and `longitude`. Both
    may also have a non-null `layer`, which is supported only by `links`.
    """

    points: DataFrame
    _leaves: Measured
    _levels: tuple[_IndexLevel, ...]

    @classmethod
    def build(cls, points: DataFrame) -> "PointIndex":
        """Build an index over points with unique ids. Extra columns are passed through to search results."""
        layer_cols = ["layer"] if "layer" in points.columns else []
        staged = stage_with_metrics(with_curve_position(points, "curve"))
        depth = max(math.ceil((staged.count - 1).bit_length() / _GROUP_BITS), 1)
        numbered = number_rows(
            staged,
            [*layer_cols, "curve", "id"],
            "node",
            start=2 ** (_GROUP_BITS * depth),
        )
        leaves = stage_with_metrics(
            _as_entries(
                numbered.selectExpr(
                    "* EXCEPT (latitude, longitude)", *unit_vector_sql()
                )
            )
        )
        return cls(
            staged.rows.drop("curve"),
            leaves,
            _build_index_levels(leaves, range(depth - 1, 0, -1), [*AXES, *layer_cols]),
        )

    def pairs_within(self, probes: DataFrame, radius_km: float) -> DataFrame:
        """Return all probe-point pairs within the radius: the probe columns, a `point` struct and `distance_km`."""
        squared_radius = _squared_radius_sql(radius_km)
        frontier = self._start(probes)
        for level in self._levels:
            frontier = _descend(frontier, level.groups).filter(
                f"{_BOX_MIN_SQUARED_CHORD} <= {squared_radius}"
            )
        return _as_pairs(
            _descend(frontier, self._leaves).filter(
                f"{_POINT_SQUARED_CHORD} <= {squared_radius}"
            ),
            probes.columns,
        )

    def nearest(
        self,
        probes: DataFrame,
        k: int,
        radius_km: float | None = None,
        own: bool = False,
    ) -> DataFrame:
        """Return each probe's `k` nearest neighbours as `id`, `point`, `distance_km` and a 1-based rank, `place`.

        The point with the probe's id is excluded unless `own` is set. Ties are broken by lowest point id.
        Probe ids must be unique, and only a few points may share the same coordinates. Each node's representative
        is an actual point, so the `k`-th nearest representative at each level bounds the search radius.
        """
        is_eligible = "true" if own else "entry.id != id"
        padded_bound = f"pow(sqrt(bound) + {_CHORD_TOLERANCE}, 2)"
        window = "PARTITION BY id ORDER BY to_sample ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        tightened_bound = f"least(bound, nth_value(to_sample, {k}) IGNORE NULLS OVER ({window})) AS bound"
        probe_cols = ["id", *(f"probe_{axis}" for axis in AXES)]

        frontier = self._with_first_bound(
            self._start(probes),
            probe_cols,
            k,
            is_eligible,
            _squared_radius_sql(radius_km),
        )
        for level in self._levels:
            candidates = _descend(frontier, level.groups).filter(
                f"{_BOX_MIN_SQUARED_CHORD} <= {padded_bound}"
            )
            representative_distance = (
                f"IF({is_eligible}, {_POINT_SQUARED_CHORD}, NULL) AS to_sample"
            )
            distances = candidates.selectExpr(
                *probe_cols,
                "node",
                "bound",
                f"{_BOX_MIN_SQUARED_CHORD} AS gap",
                representative_distance,
            )
            frontier = distances.selectExpr(
                *probe_cols, "node", "gap", tightened_bound
            ).filter(f"gap <= {padded_bound}")
        is_match = f"{is_eligible} AND {_POINT_SQUARED_CHORD} <= least({padded_bound}, {_squared_radius_sql(radius_km)})"
        pairs = _as_pairs(_descend(frontier, self._leaves).filter(is_match), ["id"])
        rank_sql = f"row_number() OVER (PARTITION BY id ORDER BY rint(distance_km * 1e{_KM_DECIMALS}), point.id) AS place"
        return pairs.selectExpr("*", rank_sql).filter(f"place <= {k}")

    def cover(self, probes: DataFrame, radius_km: float) -> RadiusMatches:
        """Run a radius search without expanding nodes that lie entirely within the radius.

        Per-node aggregates can be computed once and reused across probes, so a probe in a dense area
        only needs to check the points near the boundary of its search circle.
        """
        squared_radius = _squared_radius_sql(radius_km)
        frontier = self._start(probes)
        heights = [
            level.height
            for level in self._levels
            if level.narrowest <= km_to_chord_length(radius_km)
        ]
        covered = frontier.limit(0).select(*probes.columns, "node")
        for level in self._levels:
            frontier = _descend(frontier, level.groups).filter(
                f"{_BOX_MIN_SQUARED_CHORD} <= {squared_radius}"
            )
            if level.height in heights:
                covered = covered.union(
                    frontier.filter(
                        f"{_BOX_MAX_SQUARED_CHORD} <= {squared_radius}"
                    ).select(covered.columns)
                )
                frontier = frontier.filter(
                    f"{_BOX_MAX_SQUARED_CHORD} > {squared_radius}"
                )
        boundary_matches = _descend(frontier, self._leaves).filter(
            f"{_POINT_SQUARED_CHORD} <= {squared_radius}"
        )
        ancestors = ", ".join(
            f"shiftright(entry.node, {_GROUP_BITS * height})" for height in heights
        )
        members = self._leaves.rows.selectExpr(
            f"explode(array({ancestors})::ARRAY<BIGINT>) AS node", "entry AS point"
        )
        return RadiusMatches(
            covered, members, _as_pairs(boundary_matches, probes.columns)
        )

    def links(self, probes: DataFrame, radius_km: float) -> DataFrame:
        """Return a sparse edge list (`a`, `b`) with the same connected components as all pairs within the radius.

        The probes must include the indexed points. A probe is linked only to points in the same layer.
        All points in a node narrower than the radius are already connected, so probes link to its representative
        (the anchor) and stop descending that node as soon as any representative in it is within the radius.
        """
        squared_radius = _squared_radius_sql(radius_km)
        within_radius, may_contain_match, is_clique = (
            f"{distance} <= {squared_radius}"
            for distance in (
                _POINT_SQUARED_CHORD,
                _BOX_MIN_SQUARED_CHORD,
                _BOX_SQUARED_DIAGONAL,
            )
        )
        same_layer = "true"
        if "layer" in probes.columns:
            may_contain_match += (
                " AND layer BETWEEN entry.low_layer AND entry.high_layer"
            )
            is_clique += " AND entry.low_layer = entry.high_layer"
            same_layer = "layer = entry.layer"
        anchor = expr(f"coalesce(anchor, IF({is_clique}, entry.id, NULL))")
        is_linked = expr(
            f"anchor IS NOT NULL AND any({within_radius}) OVER (PARTITION BY id, anchor)"
        )

        frontier = self._start(probes).selectExpr("*", "bigint(NULL) AS anchor")
        edge_dfs = []
        for level in self._levels:
            frontier = _descend(frontier, level.groups).filter(may_contain_match)
            if level.narrowest <= km_to_chord_length(radius_km):
                frontier = frontier.withColumn("anchor", anchor).withColumn(
                    "linked", is_linked
                )
                edge_dfs.append(
                    frontier.filter("linked").selectExpr("id AS a", "anchor AS b")
                )
                frontier = frontier.filter("NOT linked")
        matches = _descend(frontier, self._leaves).filter(
            f"{within_radius} AND {same_layer}"
        )
        edge_dfs.append(
            matches.selectExpr("id AS a", "coalesce(anchor, entry.id) AS b")
        )
        return reduce(DataFrame.union, edge_dfs).filter("a != b")

    def _start(self, probes: DataFrame) -> DataFrame:
        """Start the probes at the root node, repartitioned evenly so that dense areas do not cause skew."""
        return _with_root_node(
            repartition_by_workload(probes, "id", work=self._leaves.count).selectExpr(
                "*", *unit_vector_sql("probe_")
            )
        )

    def _with_first_bound(
        self,
        frontier: DataFrame,
        probe_cols: Sequence[str],
        k: int,
        is_eligible: str,
        squared_radius: str,
    ) -> DataFrame:
        """Return the probes at the root, each with an initial `bound` from the lowest node covering its curve position."""
        frontier = with_curve_position(frontier, "curve")
        for level in self._levels:
            frontier = _descend(frontier, level.groups).filter(
                "entry.curve_from <= curve AND curve < entry.curve_until"
            )
        neighbours = look_up_with_staging(
            frontier.drop("entry"), self._leaves, ["node"]
        )
        # Take the minimum distance in each of `k` disjoint buckets: at least `k` points lie within the largest one.
        bucket_min_distances = (
            f"coalesce(min(IF(entry.node % {k} = {bucket} AND {is_eligible}, {_POINT_SQUARED_CHORD}, NULL)), {squared_radius})"
            for bucket in range(k)
        )
        bound = expr(
            f"least(greatest(0D, {', '.join(bucket_min_distances)}), {squared_radius}) AS bound"
        )
        return _with_root_node(
            neighbours.groupBy("id").agg(
                *(first(name).alias(name) for name in probe_cols[1:]), bound
            )
        )


def _build_index_levels(
    leaves: Measured, heights: Sequence[int], bbox_cols: Sequence[str]
) -> tuple[_IndexLevel, ...]:
    """Build all levels in one aggregation, giving each node a bounding box, representative point and curve range."""
    if not heights:
        return ()
    members = leaves.rows.selectExpr(
        "entry.*", f"explode(sequence(1, {max(heights)})) AS height"
    )
    boxes = members.groupBy(
        "height", expr(f"shiftright(node, {_GROUP_BITS} * height) AS node")
    ).agg(
        expr("min(curve) AS curve"),
        *(expr(f"min_by({name}, id) AS {name}") for name in ("id", *AXES)),
        *(expr(f"min({name}) AS low_{name}") for name in bbox_cols),
        *(expr(f"max({name}) AS high_{name}") for name in bbox_cols),
    )
    sibling_window = f"PARTITION BY shiftright(node, {_GROUP_BITS}) ORDER BY node"
    curve_ranges = boxes.selectExpr(
        "*",
        f"IF(lag(node) OVER ({sibling_window}) IS NULL, 0, curve) AS curve_from",
        f"lead(curve, 1, {2**63 - 1}) OVER ({sibling_window}) AS curve_until",
    )
    diagonals = {
        f"level_{height}": f"IF(entry.height = {height}, sqrt({_BOX_SQUARED_DIAGONAL}), NULL)"
        for height in heights
    }
    level_metrics = {
        level: expr(f"struct(count({diagonal}), min({diagonal}))")
        for level, diagonal in diagonals.items()
    }
    nodes = stage_with_metrics(_as_entries(curve_ranges), **level_metrics)
    return tuple(
        _IndexLevel(height, nodes.part(f"entry.height = {height}", count), min_diagonal)
        for height, (count, min_diagonal) in zip(heights, nodes.metrics.values())
    )


def _as_entries(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"shiftright(node, {_GROUP_BITS}) AS node", "struct(*) AS entry"
    )


def _squared_radius_sql(radius_km: float | None) -> str:
    return (
        "double('inf')"
        if radius_km is None
        else f"{km_to_chord_length(radius_km) ** 2!r}D"
    )


def _with_root_node(probes: DataFrame) -> DataFrame:
    """Set `node` to the root. A literal would make Spark plan a nested loop over its 32 entries, not a hash join."""
    return probes.selectExpr("*", "id * 0L + 1 AS node")


def _descend(frontier: DataFrame, level: Measured) -> DataFrame:
    """Expand each probe's current node into its child entries."""
    return look_up_with_staging(frontier.drop("entry"), level, ["node"]).withColumn(
        "node", expr("entry.node")
    )


def _as_pairs(matches: DataFrame, columns: Sequence[str]) -> DataFrame:
    point = col("entry").dropFields("node", "curve", *AXES).alias("point")
    return matches.select(
        *columns,
        point,
        expr(f"{great_circle_km_sql(_POINT_SQUARED_CHORD)} AS distance_km"),
    )
