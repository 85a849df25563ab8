"""Strict parsing of a single JSON object, allowing arbitrarily deep nesting in unused fields."""

from airlattice.functions import sql_string_literal

_TOKEN = sql_string_literal(r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++|.')
_LONG_DIGIT_RUN = sql_string_literal(r"([0-9]{300})[0-9]+")
_MAX_SAFE_OPEN_BRACKETS = 990
_OPTIONS = """map('columnNameOfCorruptRecord', '_corrupt',
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""


def parse_strict_object(text: str, fields: str, read_depth: int = 8) -> str:
    """Return a struct of ``fields`` if ``text`` is exactly one matching JSON object, else null.

    Spark stops parsing after the first value and would accept trailing content. To detect it, the
    text is wrapped in an array between two sentinels containing its hash: trailing content breaks
    the syntax, adds an element or displaces a sentinel. Spark also rejects over 1,000 nesting
    levels, so rejected input is retried once with containers deeper than ``read_depth`` flattened.
    """
    sentinel = _trailing_sentinel(text)
    payload = f"if(hoist, {_flatten_deep_containers(text, sentinel, read_depth)}, concat({text}, {sentinel}))"
    parsed = _parse_with_sentinels(text, payload, fields)
    open_bracket_count = (
        f"octet_length({text}) - octet_length(replace(replace({text}, '['), '{{'))"
    )
    is_retryable = f"({open_bracket_count} > {_MAX_SAFE_OPEN_BRACKETS} OR {text} RLIKE {_LONG_DIGIT_RUN})"
    return f"""aggregate(array(false, true), CAST(NULL AS struct<_seal bigint, {fields}>),
        (found, hoist) -> if(NOT hoist OR (found IS NULL AND {is_retryable}), {parsed}, found))"""


def parse_shallow_object(text: str, fields: str) -> str:
    """Parse like ``parse_strict_object`` with no retry, so nesting over 1,000 levels is malformed."""
    return _parse_with_sentinels(
        text, f"concat({text}, {_trailing_sentinel(text)})", fields
    )


def parse_balanced_object(text: str, fields: str) -> str:
    """Parse text known to have no trailing content. Much cheaper than ``parse_strict_object``.

    The struct has an extra ``_corrupt`` field, and nesting over 1,000 levels counts as malformed.
    """
    parsed = f"from_json({text}, '{fields}, _corrupt string', {_OPTIONS})"
    is_valid = f"object._corrupt IS NULL AND startswith({text}, '{{')"
    return f"get(filter(array({parsed}), object -> {is_valid}), 0)"


def _seal(text: str) -> str:
    return f"""concat('{{"_seal":', xxhash64({text}))"""


def _trailing_sentinel(text: str) -> str:
    """Build the trailing sentinel, left unclosed so that flattened containers can be appended."""
    return f"concat(',', {_seal(text)}, ',\"_hoisted\":[0')"


def _parse_with_sentinels(text: str, payload: str, fields: str) -> str:
    """Parse ``payload`` (the text plus ``_trailing_sentinel``); null unless both sentinels match."""
    parsed = f"""from_json(
        concat('{{"_items":[', {_seal(text)}, '}},', {payload}, ']}}]}}'),
        '_items array<struct<_seal bigint, {fields}>>, _corrupt string', {_OPTIONS})"""
    is_valid = f"""list._corrupt IS NULL AND size(list._items) = 3
        AND get(list._items, 0)._seal = xxhash64({text})
        AND get(list._items, 2)._seal = xxhash64({text})"""
    return f"transform(array({parsed}), list -> if({is_valid}, get(list._items, 1), NULL))[0]"


def _flatten_deep_containers(text: str, separator: str, max_depth: int) -> str:
    """Replace containers deeper than ``max_depth`` with 0 and append them after ``separator``.

    The containers are appended in sequence, each with its own nested containers replaced by 0, so
    the result is shallow and is valid if and only if the input was.
    """
    depth_deltas = """transform(tokens, token ->
        CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END)"""
    depths = f"""aggregate(sequence(0, int(log2(size(tokens) + 1))), {depth_deltas}, (sums, pass) ->
        transform(sums, (sum, at) -> sum + coalesce(get(sums, at - shiftleft(1, pass)), 0)))"""
    # Spark also rejects numbers over 1,000 digits. They are never useful, so truncating is safe.
    token = f"""if(startswith(tokens[at], '"'), tokens[at],
        regexp_replace(tokens[at], {_LONG_DIGIT_RUN}, '$1'))"""
    level = f"greatest(inside + int(tokens[at] IN (']', '}}')) - {max_depth}, 0)"

    def build_fragment(level: str, position: str, content: str) -> str:
        return (
            f"named_struct('level', {level}, 'place', {position}, 'content', {content})"
        )

    fragments = f"""flatten(transform({depths}, (inside, at) ->
        if(inside > {max_depth} AND tokens[at] IN ('[', '{{'),
           array({build_fragment(f"{level} - 1", "at", "' 0 '")}, {build_fragment(level, "at", "',' || tokens[at]")}),
           array({build_fragment(level, "at", token)}))))"""
    sorted_fragments = f"sort_array(array_append({fragments}, {build_fragment('0', 'size(tokens)', separator)}))"
    return f"""transform(array(regexp_extract_all({text}, {_TOKEN}, 0)),
        tokens -> array_join({sorted_fragments}.content, ''))[0]"""
