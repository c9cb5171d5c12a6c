"""Convert chat logs with tool calls to ordered, validated, canonical JSON lines using only DataFrame functions.

Agent logs can be out of order: results arrive late or are written early, and a call may be listed before
a call it depends on. This module joins calls to results on the call id, orders every call after its
dependencies, and places every result immediately after its call.

No step collects a whole conversation, so heavily skewed conversation sizes are supported.
"""

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_prepend,
    array_size,
    array_sort,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    nvl,
    posexplode,
    row_number,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidemark.distributed.staging import materialize, materialize_with_metrics, spool
from tidemark.llm.json_schema import Schema, find_violations

# ``tool_calls`` is a JSON array of calls. A message with role ``tool`` is the result of call ``tool_call_id``.
MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
MESSAGE = "message"
CALL = "tool_call"
RESULT = "tool_result"

# ``arguments`` is a JSON object or a string encoding one. ``depends_on`` lists call ids in the same conversation.
_TOOL_CALLS_TYPE = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)
# Turns per window partition when assigning positions, so a long conversation can be split across tasks.
_BLOCK_TURNS = 4096
# Conversations that have converged are pruned at this iteration, and again each time the iteration count doubles.
_FIRST_PRUNING_ROUND = 4


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per text, call and result in ``messages``, validating arguments against the ``tools`` schemas.

    Each row has ``conv_id``, its 0-based ``position`` in the conversation, its original ``turn``, ``kind``,
    ``call_id``, ``tool``, ``problems`` and ``json``. The JSON is canonical: keys are sorted recursively, there
    is no extra whitespace, and fields missing from the log are omitted rather than written as null.

    Invalid items are flagged, never dropped. A call may have ``missing_id``, ``repeated_id`` (the first call
    owns the id), ``unanswered``, ``unknown_dependency``, ``circular_dependency`` (where a cycle was broken),
    ``unknown_tool``, ``unreadable_arguments``, or schema violations. A result with no matching call is an
    ``orphan`` and is not reordered. A message may have ``unreadable_calls``.

    Null text is treated as empty, and there is no limit on text length. Null turns sort first, ties within a
    turn are broken deterministically, and a null ``conv_id`` forms its own conversation. Rows are deduplicated,
    extra columns are ignored, and empty input returns an empty DataFrame.
    """
    messages = messages.select(
        *StructType.fromDDL(MESSAGE_SCHEMA).names, struct("conv_id").alias("chat")
    )
    links = _resolve_call_links(
        _explode_messages(messages).filter(isnotnull("call_id"))
    )
    block_window = Window.partitionBy("block").orderBy(
        "place", "call_id", "kind", "logged", "json"
    )
    lines = _render_items(messages, links, tools).withColumn(
        "position", row_number().over(block_window).cast("long") - 1
    )

    # Only multi-block conversations are rescanned, to offset positions by the sizes of the preceding blocks.
    block_counts = (
        messages.select("chat", _turn_block("turn")).distinct().groupBy("chat").count()
    )
    long_chats, long_chat_count = materialize_with_metrics(
        block_counts.filter("count > 1")
    )
    if long_chat_count:
        block_sizes = (
            _render_items(messages.join(long_chats, "chat", "left_semi"), links, tools)
            .groupBy("block")
            .count()
        )
        offset = F.sum("count").over(
            Window.partitionBy("block.conv_id").orderBy("block.turns")
        ) - col("count")
        lines = lines.join(
            materialize(block_sizes.select("block", offset.alias("before"))),
            "block",
            "left",
        )
        lines = lines.withColumn("position", col("position") + nvl("before", lit(0)))
    return lines.select(
        "conv_id", "position", "turn", "kind", "call_id", "tool", "problems", "json"
    )


def _turn_block(turn_col: str) -> Column:
    return call_function("div", col(turn_col), lit(_BLOCK_TURNS)).alias("turns")


def _render_items(
    messages: DataFrame, links: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    """Validate, serialize and deduplicate items, adding the sort key ``place`` and partitioning by turn ``block``."""
    items = _explode_messages(messages)
    linked = items.filter(isnotnull("call_id")).join(
        links.hint("shuffle_hash"), "link", "left"
    )
    linked = linked.unionByName(
        items.filter(isnull("call_id")), allowMissingColumns=True
    )

    kind = col("kind")
    is_owner = col("logged").eqNullSafe(col("owner.logged"))
    uses_owner_sort_key = isnotnull("owner") & ((kind == RESULT) | is_owner)
    linked = linked.withColumns(
        {
            "tool": when(kind == RESULT, col("owner.tool")).otherwise(col("tool")),
            "parsed": _parse_arguments(nvl("arguments", lit("{}"))),
            "place": when(uses_owner_sort_key, col("place")).otherwise(
                _sort_key(col("logged"))
            ),
        }
    )
    problems = (
        when(
            kind == MESSAGE,
            _matching_condition_names(unreadable_calls=col("unreadable")),
        )
        .when(kind == RESULT, _matching_condition_names(orphan=isnull("owner")))
        .otherwise(_validate_call(is_owner, tools))
    )
    output_cols = (
        "conv_id",
        "turn",
        "kind",
        "call_id",
        "tool",
        problems.alias("problems"),
        _canonicalize_arguments().alias("json"),
    )
    block = struct("conv_id", _turn_block("place.anchor.turn")).alias("block")
    return (
        linked.select(*output_cols, "place", "logged", block)
        .repartition("block")
        .distinct()
    )


def _explode_messages(messages: DataFrame) -> DataFrame:
    """Explode each message into rows for its text and calls, recording their original log position in ``logged``."""
    role = col("role")
    calls_json = col("tool_calls")
    parsed = messages.select(
        "conv_id",
        "turn",
        role,
        nvl("text", lit("")).alias("text"),
        "tool_call_id",
        xxhash64(role, calls_json, "tool_call_id").alias("tie"),
        from_json(calls_json, _TOOL_CALLS_TYPE).alias("calls"),
        (~calls_json.rlike(r"^\s*+(null)?\s*+$")).alias("lists_calls"),
    )
    has_only_calls = (col("text") == "") & (nvl(array_size("calls"), lit(0)) > 0)
    parsed = parsed.withColumns(
        {
            "only_calls": has_only_calls,
            "unreadable": col("lists_calls") & isnull("calls"),
        }
    )
    # Prepend a null placeholder for the text row. Empty text that precedes calls does not produce an item.
    items = parsed.select(
        "*",
        posexplode(array_prepend(nvl("calls", array()), None)).alias("index", "call"),
    )
    is_call = col("index") > 0
    is_result = role.eqNullSafe("tool")
    items = items.filter(is_call | is_result | ~col("only_calls"))
    call_id = (
        when(is_call, col("call.id"))
        .when(is_result, col("tool_call_id"))
        .alias("call_id")
    )
    return items.select(
        "conv_id",
        "turn",
        role,
        when(is_call, CALL).when(is_result, RESULT).otherwise(MESSAGE).alias("kind"),
        call_id,
        struct("conv_id", call_id).alias("link"),
        struct("turn", "tie", "index").alias("logged"),
        when(~is_call, col("text")).alias("text"),
        col("call.name").alias("tool"),
        "call.arguments",
        array_sort(array_distinct(array_compact("call.depends_on"))).alias(
            "depends_on"
        ),
        "unreadable",
    )


def _sort_key(anchor: Column, depth: Column | int = 0) -> Column:
    """Build a sort key that is ``depth`` dependency levels after the item logged at ``anchor``."""
    return struct(anchor.alias("anchor"), lit(depth).alias("depth"))


def _resolve_call_links(items: DataFrame) -> DataFrame:
    """Resolve each call id to its first call (``owner``), final sort key (``place``) and validation flags."""
    is_call = col("kind") == CALL
    owner = F.min(when(is_call, struct("logged", "tool", "depends_on")))
    calls = items.groupBy("link").agg(
        owner.alias("owner"), bool_or(~is_call).alias("answered")
    )
    calls = spool(
        calls.filter(isnotnull("owner")).withColumn(
            "place", _sort_key(col("owner.logged"))
        )
    )

    dependencies = calls.select(
        "link", col("place").alias("own"), explode("owner.depends_on").alias("call_id")
    )
    dependencies = dependencies.select(
        "link", "own", struct("link.conv_id", "call_id").alias("needed")
    )
    edges = spool(
        dependencies.join(
            calls.select(col("link").alias("needed"), "place"), "needed", "left"
        )
    )
    dangling = (
        edges.filter(isnull("place"))
        .select("link", lit(True).alias("dangling"))
        .distinct()
    )
    reordered = _move_after_dependencies(edges.filter(isnotnull("place")))
    resolved = calls.join(reordered, "link", "left").join(dangling, "link", "left")
    sort_key = nvl("moved.place", "place").alias("place")
    return resolved.select(
        "link", "owner", "answered", "dangling", "circular", sort_key
    )


def _move_after_dependencies(edges: DataFrame) -> DataFrame:
    """Return the calls that must move to satisfy topological order, with their new sort keys in ``moved``.

    Each row of ``edges`` has a call (``link``) with its original sort key (``own``) and a dependency (``needed``)
    with its sort key (``place``). Each iteration propagates updated sort keys to dependent calls and records the
    propagation ``path``. A call that appears in its own incoming path is marked ``circular`` and stops moving.
    The iteration count follows the longest chain of out-of-order calls; an already ordered log takes one.
    """
    active_edges = edges.withColumn("path", array("needed.call_id"))
    state = None
    for iteration in count(1):
        candidate_key = _sort_key(col("place.anchor"), col("place.depth") + 1)
        updates = active_edges.filter(candidate_key > col("own")).groupBy("link")
        updates = updates.agg(
            F.max(struct(candidate_key.alias("place"), "path")).alias("push")
        )
        if state is None:
            state = updates.select(
                "link", col("push").alias("moved"), lit(False).alias("circular")
            ).limit(0)

        was_circular = nvl("circular", lit(False))
        call_id = col("link.call_id")
        is_later = isnotnull("push") & (
            isnull("moved") | (col("push.place") > col("moved.place"))
        )
        closes_cycle = is_later & array_contains("push.path", call_id)
        should_move = is_later & ~was_circular & ~closes_cycle
        new_placement = struct(
            "push.place", array_append("push.path", call_id).alias("path")
        )
        state = state.join(updates, "link", "full").select(
            "link",
            when(should_move, new_placement).otherwise(col("moved")).alias("moved"),
            (was_circular | closes_cycle).alias("circular"),
            should_move.alias("has_moved"),
        )
        state, _, moved_count = materialize_with_metrics(state, count_if("has_moved"))
        if not moved_count:
            return state
        frontier = state.filter("has_moved").select(
            col("link").alias("needed"), "moved.*"
        )
        if iteration >= _FIRST_PRUNING_ROUND and iteration.bit_count() == 1:
            active_chats = frontier.select(
                struct("needed.conv_id").alias("chat")
            ).distinct()
            edges = materialize(
                edges.join(
                    active_chats, struct("link.conv_id") == col("chat"), "left_semi"
                )
            )
        active_edges = edges.drop("place").join(frontier, "needed")


def _parse_arguments(arguments: Column) -> Column:
    """Parse a JSON string to a variant, or null if invalid. Wrapping it in brackets rejects trailing content."""
    values = try_variant_get(
        try_parse_json(concat(lit("["), arguments, lit("]"))), "$", "array<variant>"
    )
    return when(array_size(values) == 1, get(values, 0))


def _matching_condition_names(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _validate_call(is_owner: Column, tools: Mapping[str, Schema]) -> Column:
    call_problems = _matching_condition_names(
        missing_id=isnull("call_id"),
        repeated_id=isnotnull("call_id") & ~is_owner,
        unanswered=is_owner & ~col("answered"),
        unknown_dependency=is_owner & col("dangling"),
        circular_dependency=is_owner & col("circular"),
        unreadable_arguments=isnull("parsed"),
    )
    violations = (
        when(col("tool") == name, find_violations(col("parsed"), schema))
        for name, schema in tools.items()
    )
    return concat(call_problems, coalesce(*violations, array(lit("unknown_tool"))))


def _canonicalize_arguments() -> Column:
    """Serialize an item as canonical JSON. Variants keep keys sorted; unparseable arguments stay raw strings."""
    arguments = when(
        col("kind") == CALL, coalesce("parsed", col("arguments").cast("variant"))
    )
    fields = {
        "arguments": arguments,
        "content": col("text"),
        "depends_on": when(array_size("depends_on") > 0, col("depends_on")),
        "id": col("call_id"),
        "name": col("tool"),
        "role": col("role"),
        "type": col("kind"),
    }
    return to_json(
        struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "true"},
    )
