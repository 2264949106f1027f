"""Minimum-cost repair of conversation structure, with an audit trail of every edit.

Rows are grouped into chunks of bounded size, indexed by the ``stretch`` column, and defects are
detected with built-in Spark functions. Only a chunk's signature, two characters per row, is sent
to the search in ``edit_lattice``; the texts stay in the JVM, where the edits are applied.

Most conversations fit in one chunk. Longer ones are split using a distributed sort. Transition
costs between all grammar states are computed for each chunk, and a tree reduction over those costs
resolves the state at every chunk boundary. The result matches a single search over the whole
conversation.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from cardsignal.llm.edit_lattice import (
    END_MARKER,
    OPEN,
    EditLattice,
    borders,
    chained_passages,
)
from cardsignal.llm.skew import join_skewed
from cardsignal.operators.joins import broadcast_if_small
from cardsignal.operators.ordering import with_position
from cardsignal.operators.wide import aggregate, project
from cardsignal.session import cut_lineage

ROWS_PER_CHUNK = 1024

DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

# Expressions over a chunk's ``rows`` array and ``before``, the last row of the previous chunk.
ROW_DEFECTS_EXPR = r"""transform(rows, (row, at) -> CASE
    WHEN NOT row.text RLIKE r'[^\x20\x09-\x0D]' THEN 'b'
    WHEN row.said_earlier OR array_position(sayings, sayings[at]) <= at THEN 'd'
    WHEN NOT row.text RLIKE r'[.!?][\x20\x09-\x0D]*+\z' THEN 't'
    ELSE '-' END)"""
SIGNATURE_EXPR = """array_join(zip_with(rows.role, faults, (role, fault) ->
    concat(IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?'), fault)), '')"""
MISSING_TURNS_EXPR = """aggregate(
    zip_with(concat(array(before.turn), rows.turn), rows.turn,
        (earlier, turn) -> IF(turn > earlier, try_subtract(turn - 1, earlier), 0)),
    0L, (total, missing) -> try_add(total, missing))"""
ILLEGAL_TRANSITIONS_EXPR = """bigint(size(filter(
    zip_with(concat(array(before.role), rows.role), rows.role,
        (earlier, role) -> concat(left(earlier, 1), left(role, 1))),
    pair -> pair NOT IN ('su', 'ua', 'au'))))"""
REPAIRED_TURNS_EXPR = """transform(repair.turns, kept -> struct(
    get(rows, kept.row).turn AS turn,
    coalesce(kept.role, get(rows, kept.row).role) AS role,
    coalesce(get(rows, kept.row).text, '') AS text))"""
TRANSCRIPT_EXPR = (
    r"array_join(transform(turns, turn -> concat(turn.role, ':', turn.text)), '\n')"
)

TRANSITION_COSTS_SCHEMA = "array<array<array<long>>>"
REPAIR_SCHEMA = (
    "struct<cost: long, audit: string, turns: array<struct<row: int, role: string>>>"
)


def repair_conversations(
    turns: DataFrame, stretch_rows: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Edit each conversation into an optional system turn followed by user/assistant turn pairs.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Roles are
    identified by their first letter. A row's defect is the first that applies: *blank*, *duplicate*
    of an earlier row's role and text, or *truncated* if it does not end in one of ``.!?``. Keeping
    a row is free, changing a role or inserting an empty turn costs 2, and deleting costs 3. Blank
    and duplicate rows are always deleted, and keeping a truncated row costs 1. Ties are broken by
    the lexicographically smallest ``audit``, which has one initial per edit: Delete, Insert, Keep
    or Rerole.

    Returns one row per chunk of at most ``stretch_rows`` input rows: ``conv_id``, the zero-based
    chunk index ``stretch``, ``is_whole`` if it is the only chunk, the ``COUNT_COLUMNS``, the
    ``audit`` and the repaired ``turns``. ``gaps`` counts skipped turn numbers (null on overflow),
    and ``illegal`` counts invalid role transitions. Inserted turns have a null turn number.

    Rows are ordered by turn, nulls first, and then by role and text. A null role or text is treated
    as empty, and rows with a null ``conv_id`` form one conversation. Repeated rows count as
    duplicates. Texts are never shortened, and empty input gives empty output.
    """
    if stretch_rows < 2:
        raise ValueError(
            f"A stretch needs room for at least 2 rows, not {stretch_rows}."
        )
    # Wrap the id in a struct to make it a null-safe join key.
    rows = turns.selectExpr(
        "struct(conv_id) AS owner",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    long_convs = cut_lineage(
        rows.groupBy("owner").count().where(col("count") > stretch_rows)
    )
    (max_rows,) = long_convs.select(F.max("count")).first()
    if max_rows is None:
        return _repair_chunks(_wrap_short_conversations(rows))
    long_ids = broadcast_if_small(long_convs.select("owner"))
    short_df = _wrap_short_conversations(rows.join(long_ids, "owner", "left_anti"))
    long_df = _split_long_conversations(
        rows.join(long_ids, "owner", "left_semi"), stretch_rows, max_rows
    )
    return _repair_chunks(short_df).unionByName(_repair_chunks(long_df))


def repair_report(repaired: DataFrame) -> DataFrame:
    """Return the ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256`` for each conversation.

    The digest covers the repaired turns as ``role:text`` lines. Partial SHA-256 digests cannot be
    merged, so the chunks of a long conversation are streamed through the hash in order.
    """
    short_df = repaired.where("is_whole").selectExpr(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        f"sha2({TRANSCRIPT_EXPR}, 256) AS repaired_sha256",
    )
    schema = to_arrow_schema(short_df.schema.toNullable())

    def merge_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for conv_id, group in groupby(chunks, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_folded(group)}], schema
            )

    lines = f"IF(size(turns) > 0, binary({TRANSCRIPT_EXPR}), NULL) AS lines"
    long_df = repaired.where("NOT is_whole").selectExpr(
        "conv_id", "stretch", *COUNT_COLUMNS, "audit", lines
    )
    sorted_df = long_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch"
    )
    return short_df.unionByName(
        sorted_df.mapInArrow(merge_chunks, short_df.schema.toNullable())
    )


def _wrap_short_conversations(rows: DataFrame) -> DataFrame:
    """Collect each short conversation into a single chunk."""
    chunks = _gather(project(rows, ["*"], {"stretch": "0L", "said_earlier": "false"}))
    defaults = {"is_whole": "true", "is_last": "true", "entry": OPEN, "leave": OPEN}
    null_row = "CAST(NULL AS struct<turn: long, role: string>)"
    return project(chunks, ["*"], {"before": null_row, **defaults})


def _split_long_conversations(
    rows: DataFrame, chunk_size: int, max_rows: int
) -> DataFrame:
    """Split long conversations into chunks, each with its preceding row and boundary states."""
    numbered = with_position(rows, ["owner"], ["turn", "role", "text"]).selectExpr(
        "*",
        f"position div {chunk_size} AS stretch",
        f"position div {chunk_size} = (total - 1) div {chunk_size} AS is_last",
        "sha2(to_json(struct(owner, role, text)), 256) AS saying",
    )
    first_seen = aggregate(numbered, ["saying"], {"first_stretch": "min(stretch)"})
    with_first_seen = join_skewed(numbered, first_seen, "saying")
    chunks = cut_lineage(
        _gather(
            with_first_seen.withColumn("said_earlier", expr("first_stretch < stretch")),
            "is_last",
        )
    )

    last_row = (
        "struct(element_at(rows.turn, -1) AS turn, element_at(rows.role, -1) AS role)"
    )
    prev_rows = chunks.selectExpr(
        "owner", "stretch + 1 AS stretch", f"{last_row} AS before"
    )
    costs_udf = _rowwise_arrow_udf(
        lambda shape: EditLattice(shape).passages(), TRANSITION_COSTS_SCHEMA
    )
    chunk_costs = chunks.select(
        "owner", "stretch", costs_udf(_signature_column()).alias("passages")
    )
    states = _resolve_boundary_states(
        chunk_costs, chunk_size, -(-max_rows // chunk_size)
    )
    with_context = chunks.join(states, ["owner", "stretch"]).join(
        prev_rows, ["owner", "stretch"], "left"
    )
    return with_context.withColumn("is_whole", lit(False))


def _gather(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate to one row per chunk, with its sorted ``rows`` and their defects in ``faults``."""
    sorted_rows = "sort_array(collect_list(struct(turn, role, text, said_earlier)))"
    dedup_keys = (
        "transform(rows, row -> concat(length(row.role), ':', row.role, row.text))"
    )
    return (
        aggregate(rows, ["owner", "stretch", *extra_keys], {"rows": sorted_rows})
        .withColumn("sayings", expr(dedup_keys))
        .withColumn("faults", expr(ROW_DEFECTS_EXPR))
        .drop("sayings")
    )


def _resolve_boundary_states(
    chunk_costs: DataFrame, fan_in: int, max_chunks: int
) -> DataFrame:
    """Find each chunk's entry and exit states in the minimum-cost repair of its conversation.

    Up to ``fan_in`` adjacent chunks are combined in one row. If a conversation has more, each group
    is treated as one chunk of a shorter conversation, whose boundary states are resolved first.
    """
    sorted_costs = "sort_array(collect_list(struct(stretch, passages))).passages"
    with_group_id = chunk_costs.withColumn("upper", expr(f"stretch div {fan_in}"))
    groups = aggregate(with_group_id, ["owner", "upper"], {"parts": sorted_costs})
    if max_chunks <= fan_in:
        with_boundaries = project(groups, ["*"], {"entry": OPEN, "leave": OPEN})
    else:
        groups = cut_lineage(groups)
        costs = _rowwise_arrow_udf(chained_passages, TRANSITION_COSTS_SCHEMA)(
            "parts"
        ).alias("passages")
        parent_chunks = groups.select("owner", col("upper").alias("stretch"), costs)
        parent_states = _resolve_boundary_states(
            parent_chunks, fan_in, -(-max_chunks // fan_in)
        )
        with_boundaries = groups.join(
            parent_states.withColumnRenamed("stretch", "upper"), ["owner", "upper"]
        )
    explode_expr = f"""inline(transform(slice(states, 2, {fan_in}), (leave, at) ->
        struct(upper * {fan_in} + at AS stretch, states[at] AS entry, leave)))"""
    states = _rowwise_arrow_udf(borders, "array<int>")("parts", "entry", "leave")
    return with_boundaries.withColumn("states", states).selectExpr(
        "owner", explode_expr
    )


def _repair_chunks(chunks: DataFrame) -> DataFrame:
    """Find and apply the minimum-cost edits between each chunk's entry and exit states."""
    repair_udf = _rowwise_arrow_udf(_min_cost_repair, REPAIR_SCHEMA, remember=True)
    columns = {
        "gaps": MISSING_TURNS_EXPR,
        **{
            name: f"bigint(size(filter(faults, fault -> fault = '{name[0]}')))"
            for name in DEFECT_TYPES
        },
        "illegal": ILLEGAL_TRANSITIONS_EXPR,
        "cost": "repair.cost",
        "audit": "repair.audit",
        "turns": REPAIRED_TURNS_EXPR,
    }
    with_repairs = chunks.withColumn(
        "repair", repair_udf(_signature_column(), "entry", "leave")
    )
    return project(with_repairs, ["owner.conv_id", "stretch", "is_whole"], columns)


def _signature_column() -> Column:
    return expr(f"concat({SIGNATURE_EXPR}, IF(is_last, '{END_MARKER}', ''))")


def _min_cost_repair(shape: str, entry: int, leave: int) -> tuple[int, str, list]:
    lattice = EditLattice(shape)
    cost, audit = lattice.cheapest(entry, leave)
    return cost, audit, list(lattice.outcome(audit, entry))


def _rowwise_arrow_udf(
    func: Callable, return_type: str, remember: bool = False
) -> Callable[..., Column]:
    """Wrap a scalar function as an Arrow UDF. ``remember`` memoizes results within each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array(map(cache(func) if remember else func, *values), arrow_type)

    return arrow_udf(apply, return_type)


def _folded(chunks: Iterable[dict]) -> dict:
    """Reduce a conversation's ordered chunks to a single report row."""
    counts = dict.fromkeys(COUNT_COLUMNS, 0)
    audits = []
    digest, separator = sha256(), b""
    for chunk in chunks:
        for name, total in counts.items():
            fits_int64 = (
                None not in (total, chunk[name]) and total + chunk[name] < 1 << 63
            )
            counts[name] = total + chunk[name] if fits_int64 else None
        audits.append(chunk["audit"])
        if chunk["lines"] is not None:
            digest.update(separator + chunk["lines"])
            separator = b"\n"
    return counts | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
