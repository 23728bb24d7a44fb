"""Convert chat logs to training text in pure Spark SQL by replaying events into messages and applying a chat template.

Each event has a ``conv_id``, an integer ``turn``, a sequence number ``seq``, a ``kind``, a ``role`` and a ``text``.
Within a turn, each kind has the following effect:

=============== ==============================================================
``message``     starts a new message with this role and text
``delta``       appends streamed text to the latest message
``edit``        replaces the latest message's text
``regenerate``  discards the latest message's text and restarts it
``delete``      removes the latest message until it is edited or regenerated
=============== ==============================================================

Conversations are partitioned into *parts* of consecutive turns, so a very long one is distributed across many tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lag,
    length,
    lit,
    regexp_extract_all,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from citytide.functions.barriers import evaluate_once

# Tie-break order for events with the same sequence number.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

# Sentinel part number that makes events with a null turn sort last.
_LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, the role, a newline, the text, ``closing`` and a newline.

    Within roles and texts, the first character of either delimiter or any ``reserved`` token is escaped as a numeric
    character reference such as ``&#60;``, as is any ampersand that looks like the start of a reference. This leaves
    ordinary text unchanged and prevents message content from injecting a turn.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    # Control tokens used by other common templates and tokenizers.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        # Tokens of this form cannot overlap, so escaping one never creates another or leaves one unescaped.
        for token in self.controls:
            if not re.fullmatch(r"[<\[][^<\[&\n>\]]*[>\]]", token):
                raise ValueError(
                    f"the control string {token!r} is not one pair of angle or square brackets"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.closing, *self.reserved)

    def escape(self, text: Column, *extra_tokens: str) -> Column:
        for token in ("&#", *self.controls, *extra_tokens):
            text = replace(text, lit(token), lit(f"&#{ord(token[0])};{token[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        for character in "<[\n&":
            text = replace(text, lit(f"&#{ord(character)};"), lit(character))
        return text

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array with the ``role`` and ``text`` of each turn."""
        turn_pattern = rf"(?s)\Q{self.opening}\E([^\n]*)\n(.*?)\Q{self.closing}\E\n"
        roles, texts = (
            regexp_extract_all(rendered, lit(turn_pattern), group) for group in (1, 2)
        )
        return zip_with(
            roles,
            texts,
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log with one event per row."""
    return turns_df.selectExpr(
        "conv_id",
        "turn",
        "CAST(NULL AS bigint) AS seq",
        "'message' AS kind",
        "role",
        "text",
    )


def replay_events(events_df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Return each message's final ``role`` and ``text``, keyed by ``conv_id``, ``part``, ``turn`` and message index.

    Events are applied in ``seq`` order, nulls last, with ties broken by kind, role and text. Redelivered events with
    the same sequence number are deduplicated; events without one are all kept. Events of an unknown or null kind are
    dropped, and those before a turn's first ``message`` form a separate message. A message takes the first non-empty
    role among its events. Null roles and texts become empty strings, a null turn sorts last, and a null ``conv_id`` is
    treated as a regular conversation. Other columns are ignored, and an empty log produces no messages.
    """
    part = coalesce(expr(f"CAST(turn AS bigint) DIV {turns_per_part}"), lit(_LAST_PART))
    partitioned_df = (
        events_df.filter(col("kind").isin(*EVENT_KINDS))
        .select("conv_id", part.alias("part"), "turn", "seq", "kind", "role", "text")
        .fillna("", ["role", "text"])
        .repartition("conv_id", "part")
    )
    sort_keys = [
        asc_nulls_last("seq"),
        array_position(lit(list(EVENT_KINDS)), col("kind")),
        "role",
        "text",
    ]
    turn_window = Window.partitionBy("conv_id", "part", "turn").orderBy(*sort_keys)
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    event = struct("seq", "kind", "role", "text")
    message_keys = ["conv_id", "part", "turn", "message"]
    last_reset_step = F.max(expr("if(kind = 'delta', 0, step)")).over(
        Window.partitionBy(*message_keys)
    )
    return (
        partitioned_df.withColumn(
            "is_repeat", lag(event).over(turn_window).eqNullSafe(event)
        )
        .filter("seq IS NULL OR NOT is_repeat")
        .withColumns(
            {
                "step": row_number().over(turn_window),
                "message": expr("count_if(kind = 'message')").over(running_window),
            }
        )
        .withColumn("is_live", col("step") >= last_reset_step)
        .groupBy(*message_keys)
        .agg(
            expr("coalesce(min_by(role, step) FILTER (WHERE role != ''), '') AS role"),
            # Collect only the text that appears in the final message.
            expr(
                "sort_array(collect_list(struct(step, text)) FILTER (WHERE is_live AND text != '')) AS pieces"
            ),
            expr("bool_or(is_live AND kind = 'delete') AS is_deleted"),
        )
        .filter("NOT is_deleted")
        .select(*message_keys, "role", array_join("pieces.text", "").alias("text"))
    )


def render_messages(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    piece_chars: int = 2**16,
) -> DataFrame:
    """Apply the chat ``template`` to the messages returned by :func:`replay_events`.

    Concatenating ``text`` in ``part`` and ``piece`` order gives the full conversation. Most conversations fit in one
    row; long ones are split at a turn boundary after about ``piece_chars`` characters to bound the row size.
    ``loss_spans`` holds the zero-based ``start`` and the ``length``, in code points, of each text in the training loss.
    """
    header = concat(
        lit(template.opening), template.escape(col("role"), "\n"), lit("\n")
    )
    preceding_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "message")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turns_df = (
        messages_df.withColumns(
            {"header": header, "body": template.escape(col("text"))}
        )
        .withColumn("rendered", concat("header", "body", lit(template.closing + "\n")))
        .withColumn(
            "before", coalesce(F.sum(length("rendered")).over(preceding_window), lit(0))
        )
        .withColumn("is_trained", col("role").isin(*template.trained_roles))
    )
    span_sql = (
        "struct(before + length(header) AS start, bigint(length(body)) AS length)"
    )
    return (
        turns_df.groupBy(
            "conv_id", "part", expr(f"before DIV {piece_chars}").alias("piece")
        )
        .agg(
            expr("min(before) AS origin"),
            expr(
                "array_join(sort_array(collect_list(struct(before, rendered))).rendered, '') AS text"
            ),
            expr(
                f"sort_array(collect_list({span_sql}) FILTER (WHERE is_trained)) AS spans"
            ),
        )
        .withColumn(
            "loss_spans",
            expr(
                "transform(spans, s -> struct(s.start - origin AS start, s.length AS length))"
            ),
        )
        .drop("origin", "spans")
    )


def format_chats(
    events_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replay and render an event log with a single shuffle. See :func:`replay_events` and :func:`render_messages`."""
    return render_messages(replay_events(events_df), template)


def compute_chat_digests(
    rendered_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered conversations and compute counts and checksums of their turns and loss spans to audit an export.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline, and ``loss_sha256`` hashes the
    unescaped text in the loss spans. SHA-256 has no partial aggregation, so each conversation must fit in one value.
    """
    loss_texts = expr(
        "transform(loss_spans, span -> substring(text, int(span.start) + 1, int(span.length)))"
    )
    parsed_df = rendered_df.withColumn(
        "turns", evaluate_once(template.parse(col("text")))
    ).select(
        "conv_id",
        size("turns").alias("n_turns"),
        length("text").alias("chars"),
        struct(
            "part",
            "piece",
            expr(
                r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
            ).alias("turns"),
            array_join(
                transform(loss_texts, lambda text: template.unescape(text)), ""
            ).alias("loss"),
        ).alias("piece"),
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        sort_array(collect_list("piece")).alias("pieces"),
    )
    return conversations_df.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(pieces.turns, ''), 256) AS turns_sha256",
        "bigint(length(array_join(pieces.loss, ''))) AS loss_chars",
        "sha2(array_join(pieces.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )
