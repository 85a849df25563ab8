"""Profiling of fields and value types in archived response bodies, to detect schema drift."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from airlattice.functions import exprs, evaluate_once
from airlattice.operators.joins import broadcast_if_small
from airlattice.runtime import stash_observed

# Nesting levels to flatten in Spark. A normal response has five, so this leaves some headroom.
MAX_EXPLODE_DEPTH = 7

_PENDING_TYPE = "unfinished"
# Parse as [body, hash] to detect trailing garbage after the first JSON value.
_PARSE_WITH_CHECKSUM = "try_cast(try_parse_json(concat('[', body, ',', xxhash64(body), ']')) AS array<variant>)"
_CHECKSUM_MATCHES = "size(sealed) = 2 AND try_cast(get(sealed, 1) AS bigint) = seal"
_SCALAR_TYPE = """CASE schema_of_variant(value)
    WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
    ELSE 'number' END"""

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_VALUE_PATTERN = re.compile(
    rf"{_SPACE}(?:(?P<string>{_STRING})|(?P<number>{_NUMBER})|(?P<boolean>true|false)"
    rf"|(?P<null>null)|(?P<array>\[)|(?P<object>\{{)){_SPACE}"
)
_KEY_PATTERN = re.compile(rf"{_SPACE}({_STRING}){_SPACE}:")
_CLOSING_PATTERNS = {
    "array": re.compile(rf"\]{_SPACE}"),
    "object": re.compile(rf"\}}{_SPACE}"),
}


def field_profile(objects: DataFrame) -> DataFrame:
    """Return counts and the first-seen time for each field path and JSON type, at any depth.

    A fixed schema would drop unexpected fields, so bodies are parsed as variants and flattened
    level by level. Only those that Spark cannot parse or that exceed ``MAX_EXPLODE_DEPTH``
    are read again and parsed by ``count_fields``.
    """
    bodies = objects.where("body IS NOT NULL").selectExpr(
        "xxhash64(object_name) AS object",
        "xxhash64(body) AS seal",
        "updated_at",
        "body",
    )
    nodes = bodies.selectExpr(
        "* EXCEPT (body)", f"{evaluate_once(_PARSE_WITH_CHECKSUM)} AS sealed"
    ).selectExpr(
        "* EXCEPT (sealed)",
        "'$' AS field_path",
        f"'{_PENDING_TYPE}' AS json_type",
        f"if({_CHECKSUM_MATCHES}, get(sealed, 0), NULL) AS value",
    )
    for _ in range(MAX_EXPLODE_DEPTH):
        nodes = _explode_level(nodes)
    field_counts, metrics = stash_observed(
        nodes.groupBy(*nodes.drop("value").columns).agg(
            *exprs("count(*) AS occurrences")
        ),
        f"count_if(json_type = '{_PENDING_TYPE}') AS unfinished",
    )
    if metrics.unfinished:
        fallback_keys = field_counts.where(f"json_type = '{_PENDING_TYPE}'").select(
            "object", "seal"
        )
        fallback_keys = broadcast_if_small(fallback_keys, metrics.unfinished)
        fallback_counts = bodies.join(
            fallback_keys, fallback_keys.columns, "left_semi"
        ).mapInArrow(
            _count_fields_in_batches,
            "updated_at timestamp, field_path string, json_type string, occurrences bigint",
        )
        complete_counts = field_counts.join(
            fallback_keys, fallback_keys.columns, "left_anti"
        )
        field_counts = complete_counts.select(fallback_counts.columns).union(
            fallback_counts
        )
    return field_counts.groupBy("field_path", "json_type").agg(
        *exprs(
            "sum(occurrences) AS occurrences",
            "count(*) AS object_count",
            "min(updated_at) AS first_seen",
        )
    )


def count_fields(body: str | None) -> Counter[tuple[str, str]]:
    """Count JSON values by path and type, without recursion. Invalid JSON gives empty counts."""
    counts, stack, path, pos = Counter(), [], "$", 0
    while value_match := _VALUE_PATTERN.match(body or "", pos):
        counts[path, value_match.lastgroup] += 1
        pos = value_match.end()
        opened_container = value_match.lastgroup in _CLOSING_PATTERNS
        if opened_container:
            stack.append((path, value_match.lastgroup))
        while stack and (
            closing_match := _CLOSING_PATTERNS[stack[-1][1]].match(body, pos)
        ):
            pos, opened_container = closing_match.end(), False
            stack.pop()
        if not stack:
            return counts if pos == len(body) else Counter()
        if not opened_container and not body.startswith(",", pos):
            break
        pos += not opened_container
        parent_path, parent_type = stack[-1]
        if parent_type == "array":
            path = f"{parent_path}[]"
        elif key_match := _KEY_PATTERN.match(body, pos):
            path = f"{parent_path}.{json.loads(key_match[1])}"
            pos = key_match.end()
        else:
            break
    return Counter()


def _explode_level(nodes: DataFrame) -> DataFrame:
    """Resolve the JSON type of each pending value and explode its children into pending rows."""

    def build_node(path: str, value: str, json_type: str = f"'{_PENDING_TYPE}'") -> str:
        return f"named_struct('field_path', {path}, 'json_type', {json_type}, 'value', {value})"

    json_type = f"""CASE WHEN value IS NULL THEN json_type WHEN members IS NOT NULL THEN 'object'
        WHEN elements IS NOT NULL THEN 'array' ELSE {_SCALAR_TYPE} END"""
    member = build_node("concat(field_path, '.', member.key)", "member.value")
    element = build_node("concat(field_path, '[]')", "element")
    parent = build_node("field_path", "CAST(NULL AS variant)", json_type)
    children = f"""coalesce(transform(map_entries(members), member -> {member}),
        transform(elements, element -> {element}), array())"""
    return nodes.selectExpr(
        "*",
        "try_cast(value AS map<string, variant>) AS members",
        "try_cast(value AS array<variant>) AS elements",
    ).selectExpr(
        "object", "seal", "updated_at", f"inline(array_append({children}, {parent}))"
    )


def _count_fields_in_batches(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunks:
        # JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
        fields = (
            (row_index, path.encode(errors="replace").decode(), json_type, count)
            for row_index, body in enumerate(batch["body"])
            for (path, json_type), count in count_fields(body.as_py()).items()
        )
        for field_batch in batched(fields, 1000):
            row_indices, *columns = map(list, zip(*field_batch, strict=True))
            names = ["updated_at", "field_path", "json_type", "occurrences"]
            yield pa.record_batch(
                [batch["updated_at"].take(row_indices), *columns], names
            )
