"""Repair conversations so that roles alternate, using minimum-cost edits.

Implements the Viterbi algorithm, parallelized by rank convergence (Maleki, Musuvathi and
Mytkowicz). Turns are split into chunks, and each chunk runs a backward pass from an estimated cost
vector. After a few turns, the vectors depend on that estimate only by an additive constant. Fix-up
passes propagate each chunk's result to its neighbour and recompute chunks with stale inputs until
no result changes. Edits are then traced forwards through the converged costs, with boundary states
propagated in the same way.

When roles never alternate, as in a monologue, the vectors do not converge: the parity of the
remaining turn count matters at any distance from the end. Conversations that have not converged
after a few passes therefore fall back to a min-plus prefix scan over their chunks, computed by
recursive doubling.

Sorting and solving use only a digest of each text. The full texts are joined to the final edits.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ferryline.errors import require_at_least
from ferryline.functions.basics import floor_div, exact_col
from ferryline.functions.values import fingerprint
from ferryline.llm.turn_lattice import START, STATES, EditCosts, Lattice, CostVector
from ferryline.operators.numbering import number_rows
from ferryline.operators.skew import null_safe_semi_join, skew_safe_join
from ferryline.sources.scratch import iterate_while, materialize

DEFECT_TYPES = ("blank", "duplicate", "truncated")

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_CHUNK_KEY = ["conversation", "chunk"]
_RESULT_CHANGED_EXPR = "NOT result <=> earlier"
# Enough fix-up passes for any conversation whose cost vectors converge within a chunk or two.
_MAX_SIMPLE_PASSES = 3
# Sentinel position for turns inserted at the end of a conversation.
_END_POSITION = 2**61
_TRACE_TYPE = "struct<cost: bigint, edits: array<struct<position: bigint, edit: string, new_role: string>>>"


@dataclass(frozen=True)
class ConversationRepairResult:
    """The edits and defect report returned by :func:`repair_conversations`.

    ``edits`` has one row per original or inserted turn: ``conv_id``, a ``position`` that increases
    within the conversation, the original ``turn``, its defect type (``fault``), the ``edit`` (K, R,
    D or I for keep, reassign role, delete or insert), and the resulting ``role`` and ``text``,
    which are null for D.

    ``report`` has one row per conversation: the count of turn numbers missing between its minimum
    and maximum (``gaps``), a turn count per defect type, the count of invalid adjacent role pairs
    (``illegal``), and the repair ``cost``.
    """

    edits: DataFrame
    report: DataFrame

    def repaired(self) -> DataFrame:
        """Return the turns of the repaired conversations."""
        return self.edits.where("edit <> 'D'").select(
            "conv_id", "position", "role", "text"
        )


@dataclass(frozen=True)
class _ChunkDependency:
    """A chunk's dependency on the ``result`` of the neighbouring chunk at offset ``giver``.

    ``guess`` names the input column, which starts as an estimate. ``effect`` is the chunk's
    transfer function, an array that encodes its result for every input. ``through`` applies a
    transfer function to one value, and ``from_edge`` applies it to the known value at the
    conversation boundary.
    """

    guess: str
    giver: int
    result: Column
    effect: Column
    through: Callable[[Column, Column], Column]
    from_edge: Callable[[Column], Column]


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    chunk_turns: int = 16_384,
    columns: tuple[str, str, str, str] = ("conv_id", "turn", "role", "text"),
) -> ConversationRepairResult:
    """Edit each conversation so that its role initials match ``(s?(ua)+)?``.

    Each turn gets the first defect that applies: ``blank`` if it contains only ASCII whitespace,
    ``duplicate`` if its role and text appeared earlier, ``truncated`` if it does not end in . ! or ?
    Blank and duplicate turns are always deleted, and inserted turns have empty text. Ties between
    equal-cost repairs are broken by the lexicographic order of their edit codes.

    Turns are ordered by turn number (nulls first), then by role and text. A null role or text is
    treated as empty, rows with a null id form one conversation, and repeated rows count as
    duplicates. Texts may have any length. Other columns are ignored, and empty input returns empty
    results.

    ``chunk_turns`` affects performance only. A conversation of any length usually converges in one
    or two fix-up passes. In the worst case, the number of passes is logarithmic in its chunk count.
    """
    require_at_least(1, chunk_turns=chunk_turns, insert=costs.insert)
    require_at_least(0, **vars(costs))
    normalized_df = (
        turns.select(*map(exact_col, columns))
        .toDF("conv_id", "turn", "role", "text")
        .fillna("", ["role", "text"])
        .withColumn("conversation", F.struct("conv_id"))
        .withColumn("saying", fingerprint("conv_id", "role", "text"))
    )
    ordered_df = _order_turns(normalized_df)
    grouped_turns = ordered_df.where("NOT is_blank").groupBy(
        "conversation", "saying", "mark"
    )
    solved_df = _solve_chunks(
        materialize(grouped_turns.agg(F.min("place").alias("place"))),
        costs,
        chunk_turns,
    )

    # Turns excluded from the solver input are either blank or duplicates.
    defect_expr = """CASE WHEN is_blank THEN 'blank' WHEN edit IS NULL THEN 'duplicate'
                    WHEN mark = upper(mark) THEN 'truncated' END"""
    edits_df = solved_df.select("conversation", F.inline("edits"))
    annotated_df = materialize(
        ordered_df.withColumn("position", 2 * F.col("place"))
        .join(edits_df, ["conversation", "position"], "full")
        .withColumns(
            {"fault": F.expr(defect_expr), "edit": F.coalesce("edit", F.lit("D"))}
        )
    )
    return ConversationRepairResult(
        _build_repaired_turns(annotated_df, normalized_df),
        _build_report(annotated_df, solved_df, costs),
    )


def _order_turns(turns: DataFrame) -> DataFrame:
    """Return turns with a role code (``mark``) and global row number (``place``), without text."""
    keyed_df = turns.withColumn("slot", F.xxhash64("conv_id", "turn", "role"))
    text_hash = F.xxhash64("text")
    ties_df = keyed_df.groupBy("slot").agg(
        (F.min(text_hash) != F.max(text_hash)).alias("is_tied")
    )
    last_char = F.right(F.rtrim("text", F.lit(_ASCII_WHITESPACE)), F.lit(1))
    role_initial = F.expr("IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x')")
    projected_df = skew_safe_join(
        keyed_df, materialize(ties_df.where("is_tied")), ["slot"], ["saying"]
    ).select(
        "conversation",
        F.struct("turn", "role").alias("slot"),
        "saying",
        F.when(F.col("is_tied"), F.col("text")).alias("tied_text"),
        (last_char == "").alias("is_blank"),
        F.when(last_char.isin(*_SENTENCE_TERMINATORS), role_initial)
        .otherwise(F.upper(role_initial))
        .alias("mark"),
        # Lets the sort spread even identical rows across partitions.
        F.spark_partition_id().alias("origin"),
    )
    numbered_df, _ = number_rows(
        materialize(projected_df),
        ["conversation", "slot", "tied_text", "origin"],
        "place",
    )
    return numbered_df.select(
        "conversation", "place", "slot.turn", "saying", "is_blank", "mark"
    )


def _solve_chunks(turns: DataFrame, costs: EditCosts, chunk_turns: int) -> DataFrame:
    """Return one row per chunk with its ``edits`` and its share of the conversation's ``cost``."""
    numbered_df, _ = number_rows(turns.drop("saying"), ["place"])
    is_boundary = (F.col("row_no") % chunk_turns).isin(0, chunk_turns - 1)
    chunks_df = materialize(
        numbered_df.groupBy(
            "conversation", floor_div(F.col("row_no"), chunk_turns).alias("chunk")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "mark"))).alias("turns"),
            F.bool_or(is_boundary).alias("is_at_cut"),
        )
        .select(
            *_CHUNK_KEY,
            "is_at_cut",
            F.col("turns.place").alias("places"),
            F.array_join("turns.mark", "").alias("marks"),
            # Initialize each chunk as if it were a complete conversation.
            F.lit(list(costs.at_end)).cast("array<bigint>").alias("ahead"),
            F.lit(START).alias("state"),
            F.lit(True).alias("is_last"),
        )
    )
    apply_udf = partial(_apply_per_chunk, costs)
    backward_dependency = _ChunkDependency(
        guess="ahead",
        giver=1,
        result=apply_udf(_initial_cost_vector, "array<bigint>", "marks", "ahead"),
        effect=apply_udf(Lattice.cost_matrix, "array<array<bigint>>", "marks"),
        through=_min_plus_product,
        from_edge=lambda matrix: _subtract_start_cost(
            _min_plus_product(matrix, F.lit(list(costs.at_end)))
        ),
    )
    forward_dependency = _ChunkDependency(
        guess="state",
        giver=-1,
        result=apply_udf(_final_state, "int", "marks", "ahead", "state"),
        effect=apply_udf(_final_states, "array<int>", "marks", "ahead"),
        through=F.get,
        from_edge=lambda states: states[START],
    )
    backward_df = _rerun_until_converged(
        chunks_df.where("is_at_cut"), backward_dependency
    )
    forward_input_df = backward_df.withColumn("is_last", F.isnull("offer")).select(
        chunks_df.columns
    )
    forward_df = _rerun_until_converged(forward_input_df, forward_dependency).select(
        chunks_df.columns
    )
    trace_col = apply_udf(
        _trace_edits, _TRACE_TYPE, "marks", "ahead", "state", "places", "is_last"
    ).alias("traced")
    converged_df = chunks_df.where("NOT is_at_cut").union(forward_df)
    return materialize(
        converged_df.select("conversation", trace_col).select(
            "conversation", "traced.*"
        )
    )


def _rerun_until_converged(
    chunks_df: DataFrame, dependency: _ChunkDependency
) -> DataFrame:
    """Recompute chunks until each chunk's input matches its neighbour's result.

    The neighbour's result is also returned in ``offer``, which is null if there is no neighbour.
    """
    input_col = F.col(dependency.guess)
    pass_counter = count()

    def propagate_results(df: DataFrame) -> DataFrame:
        if next(pass_counter) == _MAX_SIMPLE_PASSES:
            df = _resolve_by_prefix_scan(df, dependency)
        target_chunk = (F.col("chunk") - dependency.giver).alias("chunk")
        neighbours_df = df.select(
            "conversation", target_chunk, F.col("result").alias("offer")
        )
        joined_df = df.drop("offer").join(neighbours_df, _CHUNK_KEY, "left")
        joined_df = joined_df.withColumn("earlier", F.col("result"))
        is_stale = F.coalesce(F.col("offer") != input_col, F.lit(False))
        rerun_df = joined_df.where(is_stale).withColumn(
            dependency.guess, F.col("offer")
        )
        return joined_df.where(~is_stale).unionByName(
            rerun_df.withColumn("result", dependency.result)
        )

    typed_null = F.when(F.lit(False), input_col)
    initial_df = chunks_df.withColumns(
        {"result": dependency.result, "earlier": typed_null, "offer": typed_null}
    )
    return iterate_while(initial_df, propagate_results, _RESULT_CHANGED_EXPR)


def _resolve_by_prefix_scan(
    chunks_df: DataFrame, dependency: _ChunkDependency
) -> DataFrame:
    """Compute the final chunk results of unconverged conversations with a prefix scan.

    Each pass composes transfer functions over twice as many chunks, until the span reaches the
    conversation boundary. Only these few values per chunk are shuffled.
    """

    def double_spans(spans_df: DataFrame) -> DataFrame:
        adjacent_df = spans_df.selectExpr(
            "conversation", "chunk - reach AS chunk", "effect AS further"
        )
        composed = F.transform(
            "further", lambda value: dependency.through(F.col("effect"), value)
        )
        return spans_df.join(adjacent_df, _CHUNK_KEY, "left").select(
            *_CHUNK_KEY,
            F.coalesce(composed, "effect").alias("effect"),
            F.expr("2 * reach AS reach"),
            F.expr("further IS NOT NULL AS has_grown"),
        )

    unconverged_df = null_safe_semi_join(
        chunks_df, chunks_df.where(_RESULT_CHANGED_EXPR), ["conversation"]
    )
    initial_df = unconverged_df.select(
        *_CHUNK_KEY, dependency.effect.alias("effect")
    ).withColumns(
        {"reach": F.lit(dependency.giver).cast("bigint"), "has_grown": F.lit(True)}
    )
    scanned_df = iterate_while(initial_df, double_spans, "has_grown")
    resolved_df = scanned_df.select(
        *_CHUNK_KEY, dependency.from_edge(F.col("effect")).alias("foreseen")
    )
    joined_df = chunks_df.join(resolved_df, _CHUNK_KEY, "left")
    return joined_df.withColumn("result", F.coalesce("foreseen", "result")).drop(
        "foreseen"
    )


def _min_plus_product(matrix: Column, vector: Column) -> Column:
    """Compute a chunk's entry costs from its :meth:`Lattice.cost_matrix` and its exit costs."""
    path_costs = [
        [matrix[end][state] + vector[end] for end in STATES] for state in STATES
    ]
    return F.array(*[F.least(*state_costs) for state_costs in path_costs])


def _subtract_start_cost(vector: Column) -> Column:
    return F.transform(vector, lambda cost: cost - vector[START])


def _apply_per_chunk(
    costs: EditCosts, work: Callable, result_type: str, *arguments: str
) -> Column:
    """Call ``work`` per chunk in an Arrow UDF, with a lattice and the named columns as kwargs."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = Lattice(costs)
        for batch in batches:
            yield pa.array(
                [work(lattice, **chunk) for chunk in batch.to_pylist()], arrow_type
            )

    return F.arrow_udf(process_batches, result_type)(F.struct(*arguments))


def _initial_cost_vector(lattice: Lattice, marks: str, ahead: CostVector) -> CostVector:
    return lattice.sweep(marks, ahead)[0][0]


def _final_state(lattice: Lattice, marks: str, ahead: CostVector, state: int) -> int:
    return lattice.trace(marks, ahead, state)[1]


def _final_states(lattice: Lattice, marks: str, ahead: CostVector) -> list[int]:
    return [_final_state(lattice, marks, ahead, state) for state in STATES]


def _trace_edits(
    lattice: Lattice,
    marks: str,
    ahead: CostVector,
    state: int,
    places: list[int],
    is_last: bool,
) -> tuple[int, list[tuple]]:
    edits_by_turn, state = lattice.trace(marks, ahead, state)
    edits_by_turn.append(lattice.closing(state) if is_last else [])
    edits = [
        (position, *edit)
        for turn_index, turn_edits in zip(
            [*places, _END_POSITION], edits_by_turn, strict=True
        )
        for position, edit in enumerate(
            turn_edits, 2 * turn_index - len(turn_edits) + 1
        )
    ]
    return lattice.sweep(marks, ahead)[1], edits


def _build_repaired_turns(annotated_df: DataFrame, turns: DataFrame) -> DataFrame:
    common_cols = ["conversation.conv_id", "position", "turn", "fault", "edit"]
    texts_df = turns.select("saying", "role", "text").dropDuplicates(["saying"])
    retained_df = annotated_df.where("edit IN ('K', 'R')").join(texts_df, "saying")
    deleted_or_inserted_df = annotated_df.where("edit IN ('D', 'I')")
    return retained_df.selectExpr(
        *common_cols, "coalesce(new_role, role) AS role", "text"
    ).union(
        deleted_or_inserted_df.selectExpr(
            *common_cols, "new_role", "IF(edit = 'I', '', NULL)"
        )
    )


def _build_report(
    annotated_df: DataFrame, solved_df: DataFrame, costs: EditCosts
) -> DataFrame:
    turns = annotated_df.where("place IS NOT NULL")
    previous_df = turns.selectExpr(
        "conversation", "place + 1 AS place", "mark AS mark_before"
    )
    role_pair = F.lower(F.concat("mark_before", "mark"))
    span_expr = "decimal(0) + max(turn) - min(turn) + 1"
    counts_df = (
        turns.join(previous_df, ["conversation", "place"], "left")
        .groupBy("conversation")
        .agg(
            F.expr(
                f"try_cast(zeroifnull({span_expr} - count(DISTINCT turn)) AS bigint) AS gaps"
            ),
            *[
                F.count_if(F.col("fault") == defect).alias(defect)
                for defect in DEFECT_TYPES
            ],
            F.count_if(~role_pair.isin(*_VALID_ROLE_PAIRS)).alias("illegal"),
        )
    )
    solver_costs_df = solved_df.groupBy("conversation").agg(F.sum("cost").alias("cost"))
    cost_expr = f"zeroifnull(cost) + {costs.delete} * (blank + duplicate) AS cost"
    return counts_df.join(solver_costs_df, "conversation", "left").selectExpr(
        "conversation.conv_id", "gaps", *DEFECT_TYPES, "illegal", cost_expr
    )
