"""Proximity analysis for each site: nearest DC charging, nearby competitors and hub clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, expr, monotonically_increasing_id

from chargelake.geo.spots import COORDINATE_COLUMNS, group_by_coordinates
from chargelake.network import Network, get_geolocated_sites
from chargelake.operators.graphs import connected_components
from chargelake.operators.grid import join_within_distance, with_cube_id
from chargelake.operators.hot_keys import look_up, look_up_with_staging
from chargelake.operators.proximity import RadiusMatches, PointIndex
from chargelake.operators.staging import stage_with_metrics, stage
from chargelake.sources.dataset import Dataset


def _limit_sites_per_group(
    sites: DataFrame, group_columns: Sequence[str], limit: int
) -> DataFrame:
    """Keep the `limit` lowest site ids per group. Spark applies the limit within each task before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_columns)} ORDER BY site_id) AS rank"
    return sites.selectExpr("*", rank_expr).filter(f"rank <= {limit}").drop("rank")


def _as_points(sites: DataFrame) -> DataFrame:
    return sites.selectExpr("site_id AS id", *COORDINATE_COLUMNS)


def find_nearest_dc_sites(network: Network, k: int = 3) -> DataFrame:
    """Return the `k` nearest other DC charging sites for each geolocated site, with no distance limit."""
    sites = stage(network.located_sites_with_dc())
    # Ties are broken by lowest id, so only the first k + 1 sites at the same coordinates can be nearest neighbours.
    index = PointIndex.build(
        _as_points(
            _limit_sites_per_group(sites.filter("has_dc"), COORDINATE_COLUMNS, k + 1)
        )
    )
    # Co-located sites share one query. Fetch k + 1 neighbours, since the results may include the site itself.
    query_points = stage(group_by_coordinates(sites).drop("sites"))
    matches = index.nearest(query_points, k + 1, own=True)
    nearest_expr = expr(
        "sort_array(collect_list(struct(place, point.id AS dc_site_id, distance_km))) AS nearest"
    )
    per_point = query_points.join(matches.groupBy("id").agg(nearest_expr), "id").select(
        *COORDINATE_COLUMNS, "nearest"
    )
    explode_expr = f"posexplode(slice(filter(nearest, one -> one.dc_site_id != site_id), 1, {k})) AS (before, one)"
    neighbours = look_up(sites, per_point, COORDINATE_COLUMNS, "inner").selectExpr(
        "site_id", explode_expr
    )
    return neighbours.selectExpr(
        "site_id", "before + 1 AS place", "one.dc_site_id", "one.distance_km"
    )


def count_nearby_competitors(locations: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Count the other sites, competitor sites and distinct competitors within the radius of each geolocated site.

    Operators get numeric ids, and operator sets are stored as bitsets with 64 bits per `word`, so a
    whole group's operators can be merged into a site's set cheaply. Word -1 represents a null operator.
    Co-located sites of the same operator are collapsed into a single weighted point.
    """
    sites = stage(get_geolocated_sites(locations, "operator"))
    operator_ids = stage_with_metrics(
        sites.select("operator")
        .distinct()
        .withColumn("operator_no", monotonically_increasing_id())
    )
    encoded_sites = look_up(sites, operator_ids, ["operator"]).fillna(
        {"operator_no": -1}
    )
    point_keys = [*COORDINATE_COLUMNS, "operator_no"]
    index = PointIndex.build(
        encoded_sites.groupBy(point_keys).agg(
            F.min("site_id").alias("id"), count("*").alias("weight")
        )
    )

    bitsets = _partial_operator_counts(
        index.cover(index.points.drop("weight"), radius_km)
    ).groupBy("id", "word")
    bitsets = bitsets.agg(
        bit_or("bits").alias("bits"),
        F.sum("sites").alias("sites"),
        F.sum("own").alias("own"),
    )
    totals = bitsets.groupBy("id").agg(
        expr("sum(sites) - 1 AS neighbours"),
        expr("sum(IF(word < 0, 0, sites - own)) AS rival_sites"),
        expr(
            "sum(IF(word < 0, 0, bit_count(bits) - least(own, 1))) AS rival_operators"
        ),
    )
    return look_up(
        encoded_sites, index.points.join(totals, "id"), point_keys, "inner"
    ).select("site_id", *totals.columns[1:])


def _partial_operator_counts(matches: RadiusMatches) -> DataFrame:
    """Return partial aggregates by `id` and `word`: operator `bits`, total `sites` and same-operator sites (`own`)."""

    def bitset_exprs(id_column: str) -> tuple[str, str]:
        return (
            f"shiftright({id_column}, 6) AS word",
            f"shiftleft(1L, int({id_column} & 63)) AS bits",
        )

    per_operator = stage_with_metrics(
        matches.members.groupBy("node", "point.operator_no").agg(
            F.sum("point.weight").alias("count")
        )
    )
    per_word = per_operator.rows.selectExpr(
        "node", *bitset_exprs("operator_no"), "count"
    ).groupBy("node", "word")
    per_word = stage_with_metrics(
        per_word.agg(bit_or("bits").alias("bits"), F.sum("count").alias("sites"))
    )

    own_count_expr = "IF(point.operator_no = operator_no, point.weight, 0L) AS own"
    point_counts = matches.others.selectExpr(
        "id",
        *bitset_exprs("point.operator_no"),
        "point.weight AS sites",
        own_count_expr,
    )
    group_counts = look_up_with_staging(matches.groups, per_word, ["node"]).selectExpr(
        "id", "word", "bits", "sites", "0L"
    )
    own_group_counts = look_up_with_staging(
        matches.groups, per_operator, ["node", "operator_no"]
    )
    return point_counts.union(group_counts).union(
        own_group_counts.selectExpr("id", *bitset_exprs("operator_no"), "0L", "count")
    )


def cluster_hubs(
    locations: DataFrame, radius_km: float = 0.5, min_neighbours: int = 3
) -> DataFrame:
    """Cluster geolocated sites with DBSCAN and return each site's `role` and `hub_id`.

    A 'core' site has at least `min_neighbours` within the radius. Connected core sites form a hub, identified by their
    lowest site id. A 'border' site takes the lowest hub id among its core neighbours. All other sites are 'isolated'.
    """
    sites = stage(get_geolocated_sites(locations))
    sparse_sites = stage_with_metrics(
        _find_sparse_sites(sites, radius_km, min_neighbours)
    )
    index = PointIndex.build(
        _as_points(sites.join(sparse_sites.for_join(), "site_id", "left_anti"))
    )
    components = connected_components(index.links(index.points, radius_km))
    core_sites = stage(
        index.points.join(components, "id", "left").selectExpr(
            "id", *COORDINATE_COLUMNS, "coalesce(component, id) AS hub_id"
        )
    )

    nearby_hubs = join_within_distance(core_sites, sparse_sites.rows, radius_km).select(
        "near.site_id", "hub_id"
    )
    by_site = nearby_hubs.unionByName(
        sparse_sites.rows.select("site_id"), allowMissingColumns=True
    ).groupBy("site_id")
    non_core_sites = by_site.agg(
        expr("IF(count(hub_id) > 0, 'border', 'isolated') AS role"),
        F.min("hub_id").alias("hub_id"),
    )
    return non_core_sites.union(core_sites.selectExpr("id", "'core'", "hub_id"))


def _find_sparse_sites(
    sites: DataFrame, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Return the sites with fewer than `min_neighbours` other sites within the radius.

    Sites in the same grid cube are all within the radius of each other, so only sites in nearly empty
    cubes can qualify. These are sparse enough to count their neighbours with a plain grid join.
    """
    capped_sites = _limit_sites_per_group(
        with_cube_id(sites, radius_km, "cube_no"), ["cube_no"], min_neighbours + 1
    )
    with_cube_counts = capped_sites.selectExpr(
        "*", "count(*) OVER (PARTITION BY cube_no) AS in_cube"
    )
    candidates = with_cube_counts.filter(f"in_cube <= {min_neighbours}").select(
        sites.columns
    )
    nearby_counts = (
        join_within_distance(sites, candidates, radius_km)
        .select("near.*")
        .groupBy(sites.columns)
        .count()
    )
    return nearby_counts.filter(f"count <= {min_neighbours}").drop("count")


def nearest_dc_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest other DC sites for each geolocated site, by great-circle distance.

    These are a driver's closest fast-charging alternatives. Distance ties are broken by lowest site id.
    """
    return find_nearest_dc_sites(Network.read(spark, data_dir))


def competitors_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites and competing operators within one kilometre of each geolocated site.

    A competitor is any named operator other than the site's own, compared by exact string match.
    """
    return count_nearby_competitors(Dataset(spark, data_dir).locations)


def charging_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify dense charging hubs of any shape, and the isolated sites outside them.

    A hub's core sites are those with at least three other sites within 500 metres.
    """
    return cluster_hubs(Dataset(spark, data_dir).locations)
