"""Format conversations for training, using a state machine defined by a chat template."""

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    count,
    inline,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    replace,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kilotrace.llm.documents import materialize, measured
from kilotrace.operators.joins import lookup_join
from kilotrace.sources.scratch import materialize_bucketed_table, prompt_shuffle_cleanup

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, valid boolean"
)


@dataclass(frozen=True)
class Role:
    """A state in the state machine: the allowed next roles, and whether its text contributes to the loss."""

    then: tuple[str, ...]
    may_start: bool = False
    may_end: bool = False
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Role transitions and the turn format: ``turn_start``, role, ``role_end``, text, ``turn_end``, ``gap``.

    Within roles and text, control strings and ``escape`` itself are encoded as ``escape`` followed by a digit.
    """

    roles: Mapping[str, Role]
    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    gap: str = "\n"
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    loss_on_turn_end: bool = False

    def __post_init__(self):
        markers = (self.turn_start, self.role_end, self.turn_end)
        if len(self.escape) != 1 or any(
            not marker or marker[0].isdigit() for marker in (self.escape, *markers)
        ):
            raise ValueError(
                "The escape must be one character; no marker may be empty or start with a digit"
            )
        for marker in markers:
            if self.escape in marker or any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"The marker {marker!r} holds the escape or can overlap itself"
                )

    def codes(self, in_role: bool = False) -> list[tuple[str, str]]:
        """Return (reserved string, escape sequence) pairs in replacement order."""
        reserved = [self.escape, self.turn_start, self.turn_end] + [
            self.role_end
        ] * in_role
        return [
            (string, f"{self.escape}{index}") for index, string in enumerate(reserved)
        ]

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        for string, escape_sequence in self.codes(in_role):
            text = replace(text, lit(string), lit(escape_sequence))
        return text

    def unescaped(self, text: str) -> str:
        for string, escape_sequence in (
            reversed(self.codes(in_role=True)) if self.escape in text else ()
        ):
            text = text.replace(escape_sequence, string)
        return text


DEFAULT_TEMPLATE = ChatTemplate(
    {
        "system": Role(then=("user",), may_start=True),
        "user": Role(then=("assistant",), may_start=True),
        "assistant": Role(then=("user", "tool"), may_end=True, loss=True),
        "tool": Role(then=("assistant", "tool")),
    }
)


def format_conversations(
    conversations: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Apply the chat template to (``conv_id``, ``turn``, ``role``, ``text``) rows and return formatted segments.

    Each segment has ``conv_id``, a zero-based ``segment`` index, ``text``, a ``loss`` flag and ``legal``:
    whether the turn is a valid transition and, for the last turn, a valid final state. Invalid turns are
    still emitted and the state machine continues from their role, so callers decide what to filter out.

    Null text and roles are treated as empty strings. Rows are ordered by turn (nulls last), then role and
    text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    """

    def has_role_flag(column: str, flag: str) -> Column:
        return col(column).isin(
            [name for name, role in template.roles.items() if getattr(role, flag)]
        )

    is_valid_transition = when(
        col("state").isNull(), has_role_flag("role", "may_start")
    )
    for name, role in template.roles.items():
        is_valid_transition = is_valid_transition.when(
            col("state") == name, col("role").isin(list(role.then))
        )
    is_valid_turn = is_valid_transition.otherwise(False) & (
        ~col("is_last") | has_role_flag("role", "may_end")
    )

    header = concat(
        lit(template.turn_start),
        template.escaped(col("role"), True),
        lit(template.role_end),
    )
    turn_parts = [
        (header, lit(False)),
        (template.escaped(col("text")), has_role_flag("role", "loss")),
        (
            lit(template.turn_end + template.gap),
            has_role_flag("role", "loss") & lit(template.loss_on_turn_end),
        ),
    ]
    segments = [
        struct(
            (col("position") * len(turn_parts) + index).alias("segment"),
            text.alias("text"),
            loss.alias("loss"),
        )
        for index, (text, loss) in enumerate(turn_parts)
    ]
    turns = _with_states(conversations).withColumn("legal", is_valid_turn)
    return turns.select("conv_id", inline(array(*segments)), "legal")


def _with_states(conversations: DataFrame) -> DataFrame:
    """Return each turn with its ``position``, ``state`` (the previous turn's role) and ``is_last`` flag.

    A global sort range-partitions the rows (``page`` is the partition id), spreading a very large conversation
    across tasks. Only the running turn count and the state are carried across partition boundaries.
    """
    turns = conversations.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    sorted_turns = turns.orderBy("conv_id", asc_nulls_last("turn"), "role", "text")
    indexed_turns = sorted_turns.withColumns(
        {"page": spark_partition_id(), "row": monotonically_increasing_id()}
    )
    with prompt_shuffle_cleanup(turns.sparkSession):
        bucketed_turns = materialize_bucketed_table(indexed_turns, "page")

    conversation_window = Window.partitionBy("conv_id").orderBy("page")
    partition_stats = bucketed_turns.groupBy("conv_id", "page").agg(
        count("*").alias("size"), max_by("role", "row").alias("exit")
    )
    partition_stats = partition_stats.withColumns(
        {
            "entry": lag("exit").over(conversation_window),
            "before": F.sum("size").over(conversation_window) - col("size"),
            "continues": lead("page").over(conversation_window).isNotNull(),
        }
    )
    boundary_states = measured(
        materialize(partition_stats.where("before > 0 OR continues"))
    )
    partition_window = Window.partitionBy("conv_id", "page").orderBy("row")
    window_exprs = {"previous": lag("role"), "next": lead("role"), "step": row_number()}
    windowed_turns = bucketed_turns.withColumns(
        {name: expr.over(partition_window) for name, expr in window_exprs.items()}
    )
    return lookup_join(
        windowed_turns, boundary_states, ["conv_id", "page"], "left"
    ).selectExpr(
        "conv_id",
        "role",
        "text",
        "coalesce(before, 0) + step - 1 AS position",
        "coalesce(previous, entry) AS state",
        "next IS NULL AND continues IS NOT TRUE AS is_last",
    )


def digest_conversations(
    segments: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted text back into turns using only its markers, and compute digests to audit against the source.

    Returns one row per conversation: ``n_turns``; ``turns_sha256`` over each newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text selected by the loss mask; ``formatted_chars``; and
    whether the turn order is ``valid``. SHA-256 is sequential, so each conversation streams through a single
    task, which buffers only one turn at a time.
    """
    schema = StructType.fromDDL(_DIGEST_SCHEMA)

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            {"conv_id": conv_id} | _digest_conversation(group, template)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(digests, 4096):
            yield pa.RecordBatch.from_pylist(list(chunk), to_arrow_schema(schema))

    return (
        segments.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(digest_batches, schema)
    )


def _digest_conversation(segments: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    buffer = ""
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "valid": True}
    for segment in segments:
        totals["formatted_chars"] += len(segment["text"])
        totals["valid"] &= segment["legal"]
        if segment["loss"]:
            text = template.unescaped(segment["text"])
            totals["loss_chars"] += len(text)
            loss_hash.update(text.encode())
        *complete_turns, buffer = (buffer + segment["text"]).split(
            template.turn_end + template.gap
        )
        for turn in complete_turns:
            role, _, text = turn.removeprefix(template.turn_start).partition(
                template.role_end
            )
            turns_hash.update(
                f"{template.unescaped(role)}\n{template.unescaped(text)}\n".encode()
            )
            totals["n_turns"] += 1
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
