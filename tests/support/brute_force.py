"""Plain Python reference implementations for jobs that are hard to express in SQL."""

import heapq
import json
import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator
from itertools import product

from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from chargelake.schemas import SITE_DOCUMENT_SCHEMA
from tests.support.rows import RUN_TIME

Point = tuple[float, float]


def parse_strict_json(text: str | None, float_type: type = float):
    """Parse the text as JSON, returning None if it is not strict JSON."""
    try:
        return json.loads(text or "", parse_constant=int, parse_float=float_type)
    except ValueError:
        return None


def as_bigint(value) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def cast_json_value(value, data_type: DataType):
    """Cast a JSON value to `data_type`, lowercasing field names. Raise ValueError on a type mismatch."""
    match data_type, value:
        case (_, None) | (StringType(), str()):
            return value
        case StringType(), _:
            return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        case LongType(), int() if as_bigint(value) is not None:
            return value
        case DoubleType(), int() | float() if type(value) is not bool:
            return float(value)
        case ArrayType(), list():
            return [
                cast_json_value(element, data_type.elementType) for element in value
            ]
        case StructType(), dict():
            return {
                field.name.lower(): cast_json_value(
                    value.get(field.name), field.dataType
                )
                for field in data_type
            }
    raise ValueError(f"{value!r} is no {data_type.simpleString()}")


def fitting_parts(value, data_type: DataType = SITE_DOCUMENT_SCHEMA):
    """Cast like `cast_json_value`, but replace each value that cannot be cast with None."""
    match data_type, value:
        case ArrayType(), list():
            return [fitting_parts(element, data_type.elementType) for element in value]
        case StructType(), dict():
            return {
                field.name.lower(): fitting_parts(value.get(field.name), field.dataType)
                for field in data_type
            }
    try:
        return cast_json_value(value, data_type)
    except ValueError:
        return None


def is_site(document) -> bool:
    try:
        return (
            document is not None
            and cast_json_value(document, SITE_DOCUMENT_SCHEMA)["id"] is not None
        )
    except ValueError:
        return False


def is_site_line(line: str) -> bool:
    """Return whether a line is a site document matching the schema, including values shadowed by duplicate keys."""

    def matches_schema(value, data_type: DataType) -> bool:
        match data_type, value:
            case StructType(), tuple():
                return all(
                    matches_schema(child, data_type[key].dataType)
                    for key, child in value
                    if key in data_type.names
                )
            case ArrayType(), list():
                return all(
                    matches_schema(element, data_type.elementType) for element in value
                )
        try:
            cast_json_value(value, data_type)
        except ValueError:
            return False
        return True

    return is_site(parse_strict_json(line)) and matches_schema(
        json.loads(line, object_pairs_hook=tuple), SITE_DOCUMENT_SCHEMA
    )


def flat_rows(
    value, data_type: DataType = SITE_DOCUMENT_SCHEMA, path: tuple[str, ...] = ()
) -> list[dict]:
    if isinstance(data_type, ArrayType):
        return [
            row
            for element in value or [None]
            for row in flat_rows(element, data_type.elementType, path)
        ]
    if not isinstance(data_type, StructType):
        return [{"_".join(path): value}]
    fields = {field.name.lower(): field.dataType for field in data_type}
    rows_per_field = [
        flat_rows((value or {}).get(name), field_type, (*path, name))
        for name, field_type in fields.items()
    ]
    return [
        {name: cell for part in parts for name, cell in part.items()}
        for parts in product(*rows_per_field)
    ]


def bronze_rows(documents: Iterable[dict], storage_path: str = "tree") -> list[dict]:
    """Build the expected bronze table rows from documents already cast to the schema."""
    rows = [row for document in documents for row in flat_rows(document)]
    rows.sort(
        key=lambda row: [
            (value is not None, value)
            for value in (row["connections_id"], *row.values())
        ]
    )
    row_numbers = Counter()
    for row in rows:
        row_numbers[row["id"]] += 1
        row["connections_num_of_points"] = row_numbers[row["id"]]
        row.update(
            source_name="REGISTRY_API",
            created_timestamp=f"{RUN_TIME:%Y-%m-%dT%H:%M:%SZ}",
        )
        row.update(ingest_timestamp=RUN_TIME, storage_path=storage_path)
    return rows


def iter_nested_values(value, path: tuple = ()) -> Iterator[tuple[tuple, object]]:
    """Yield (path, value) for every non-null value at any depth. None in a path denotes an array element."""
    if value is not None:
        yield path, value
    if isinstance(value, dict | list):
        for key, child in (
            value.items()
            if isinstance(value, dict)
            else ((None, element) for element in value)
        ):
            yield from iter_nested_values(child, (*path, key))


def iter_scalar_values(document: dict) -> Iterator[tuple[str, object]]:
    for path, value in iter_nested_values(document):
        if not isinstance(value, dict | list):
            yield "".join("[]" if key is None else f".{key}" for key in path)[1:], value


def get_non_null_columns(documents: list[dict]) -> list[set[str]]:
    """Return the non-null columns of each flattened row, including fields not declared in the schema."""
    types_by_path = defaultdict(set)
    for path, value in (
        entry for document in documents for entry in iter_nested_values(document)
    ):
        types_by_path[path].add(type(value))

    def get_column_sets(
        value, path: tuple, declared_type: DataType | None
    ) -> list[set[str]]:
        if value is None:
            return [set()]
        if isinstance(declared_type, AtomicType) or types_by_path[path] not in (
            {dict},
            {list},
        ):
            return [{"_".join(key for key in path if key is not None).lower()}]
        if isinstance(value, list):
            element_type = declared_type and declared_type.elementType
            return [
                row
                for element in value or [None]
                for row in get_column_sets(element, (*path, None), element_type)
            ]
        field_types = {field.name: field.dataType for field in declared_type or []}
        rows_per_field = [
            get_column_sets(child, (*path, name), field_types.get(name))
            for name, child in value.items()
        ]
        return [set().union(*parts) for parts in product(*rows_per_field)]

    return [
        row
        for document in documents
        for row in get_column_sets(document, (), SITE_DOCUMENT_SCHEMA)
    ]


def distance_km(start: Point, end: Point) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*start, *end))
    lat_term = math.sin((lat1 - lat2) / 2) ** 2
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(min(math.sqrt(lat_term + lon_term), 1))


def get_grid_cell(point: Point, cell_degrees: float) -> tuple[int, int]:
    return math.floor(point[0] / cell_degrees), math.floor(point[1] / cell_degrees)


def get_cell_centre(cell: tuple[int, int], cell_degrees: float) -> Point:
    return (cell[0] + 0.5) * cell_degrees, (cell[1] + 0.5) * cell_degrees


def compute_shortest_path_costs(
    origin: Hashable, edges: Iterable[tuple[Hashable, Hashable, float]]
) -> dict:
    """Return the shortest-path cost from `origin` to each reachable vertex, using Dijkstra's algorithm."""
    adjacency = defaultdict(list)
    for src, dst, cost in edges:
        adjacency[src].append((dst, cost))
    min_costs, queue = {}, [(0, origin)]
    while queue:
        path_cost, vertex = heapq.heappop(queue)
        if vertex not in min_costs:
            min_costs[vertex] = path_cost
            for dst, cost in adjacency[vertex]:
                heapq.heappush(queue, (path_cost + cost, dst))
    return min_costs


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each non-isolated vertex to the smallest vertex ID in its component. Self-loops are ignored."""
    symmetric_edges = [
        (*endpoints, 0) for a, b in edges if a != b for endpoints in ((a, b), (b, a))
    ]
    component_ids = {}
    for vertex in sorted({src for src, _, _ in symmetric_edges}):
        if vertex not in component_ids:
            component_ids |= dict.fromkeys(
                compute_shortest_path_costs(vertex, symmetric_edges), vertex
            )
    return component_ids


def compute_routes(dc_sites: list[Point]) -> list[tuple]:
    site_counts = Counter(get_grid_cell(site, 0.5) for site in dc_sites)
    origin = min(site_counts, key=lambda cell: (-site_counts[cell], cell), default=None)
    pairs = [
        (a, b, distance_km(get_cell_centre(a, 0.5), get_cell_centre(b, 0.5)))
        for a in site_counts
        for b in site_counts
    ]
    hops = compute_shortest_path_costs(
        origin, [(a, b, 1) for a, b, distance in pairs if distance <= 400]
    )
    distances = compute_shortest_path_costs(
        origin, [(a, b, distance) for a, b, distance in pairs if distance <= 400]
    )
    return [
        (*cell, n_sites, hops.get(cell), distances.get(cell))
        for cell, n_sites in site_counts.items()
    ]


def select_placements(sites: list[Point], dc_sites: list[Point]) -> list[tuple]:
    unserved_sites = [
        site
        for site in sites
        if all(distance_km(site, dc_site) > 25 for dc_site in dc_sites)
    ]
    coverage = {
        cell: {
            i
            for i, site in enumerate(unserved_sites)
            if distance_km(site, get_cell_centre(cell, 0.25)) <= 25
        }
        for cell in {get_grid_cell(site, 0.25) for site in unserved_sites}
    }
    placements, remaining = [], set(range(len(unserved_sites)))
    while len(placements) < 10 and any(
        covered & remaining for covered in coverage.values()
    ):
        best_cell = min(
            coverage, key=lambda cell: (-len(coverage[cell] & remaining), cell)
        )
        placements.append(
            (
                len(placements) + 1,
                *best_cell,
                len(coverage[best_cell] & remaining),
                len(remaining - coverage[best_cell]),
            )
        )
        remaining -= coverage[best_cell]
    return placements
