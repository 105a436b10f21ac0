"""Convert threads whose messages quote each other into linear dialogues for chat training.

Uses only DataFrame operations. Linking shuffles only hashes and numbers, and no step collects a
thread into a single task, so a thread can be as large as an entire mailing list.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.arrays import let
from cutover.functions.joins import hint_if_small, splittable_join, union_all
from cutover.functions.ordering import in_sliced_sequence
from cutover.llm.expressions import ASCII_WHITESPACE, row_key, text_or_empty
from cutover.storage.scratch import as_table, materialize_pass

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
CHAT_MARKERS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
UNKNOWN_ROLE = "unknown"

_QUOTE_PREFIX = r"^[ \t>]*"
# The attribution line that mail clients put before a quote, in English, French, German and Spanish.
_ATTRIBUTION = r"(?i)(wrote|writes|a écrit|schrieb[^:]{0,200}|escribió)\h?:\s*$"
# The start of an attribution line, including its date. Detects attributions that were line-wrapped.
_ATTRIBUTION_START = r"^(On|Le|Am|El) .*\d{1,2}[:/.]\d\d"
# The newline before an opening or closing code fence.
_BEFORE_FENCE = r"\n(?= {0,3}(?:`{3,}+[^`\n]*+|~{3,}+[^~\n]*+)(?:\n|\z))"


def link_replies(messages: DataFrame, min_chars: int = 8) -> DataFrame:
    """Strip quotes from ``(conv_id, turn, role, text)`` messages and assign each to a dialogue.

    A line's quote depth is its number of leading ``>``, unless it is inside a fenced code block.

    Passages (lines and paragraphs) are compared on their lower-cased letters and digits, so
    wrapping and punctuation do not matter. Those with fewer than ``min_chars`` such characters are
    ignored. A passage's origin is the first message in the thread that contains it unquoted. A
    message's parent is the earlier message it quotes at the lowest depth, with ties broken by most
    quoted characters, then by recency. If there is none, the parent is the previous message.

    The first reply to a message continues that message's dialogue, and each later reply starts a
    new one. Adds ``parent_turn``, ``quotes_parent``, ``n_quoted_lines``, ``dialogue_id`` and
    ``reply_no``, the message's zero-based position in its dialogue.

    Null texts are treated as empty, and quote-only messages are kept with an empty text. Texts are
    never truncated. Duplicate rows are dropped. Distinct messages with the same turn are ordered
    by content hash, and null turns sort last. Rows with a null ``conv_id`` form one thread. Other
    columns are ignored, and empty input yields empty output.
    """
    parsed = messages.select(
        "conv_id",
        "turn",
        "role",
        row_key("conv_id", "turn", "role", "text").alias("key"),
        F.monotonically_increasing_id().alias("row"),
        _parse_lines(text_or_empty()).alias("lines"),
    )
    derived_columns = {
        "text": let(F.col("lines"), _strip_quoted_lines),
        "n_quoted_lines": F.size(F.filter("lines", lambda line: line["depth"] > 0)),
        "passages": let(F.col("lines"), lambda lines: _hash_passages(lines, min_chars)),
    }
    parsed = as_table(parsed.withColumns(derived_columns).drop("lines"), "messages")
    ordered = as_table(_order_by_thread(parsed), "thread-order")
    message_numbers = hint_if_small(ordered.select("row", "thread", "message"))
    passages = parsed.join(message_numbers, "row").select(
        "thread", "message", F.inline("passages")
    )
    replies = ordered.join(_find_quoted_parents(passages), "row", "left").select(
        "row",
        "key",
        "message",
        F.coalesce("origin", "previous").alias("parent"),
        F.isnotnull("origin").alias("quotes_parent"),
    )
    replies = as_table(replies, "replies")
    links = replies.select(
        "row", F.col("parent.turn").alias("parent_turn"), "quotes_parent"
    )
    positions = as_table(
        links.join(_assign_dialogue_positions(replies), "row"), "places"
    )
    linked = parsed.join(hint_if_small(positions), "row").drop("row", "key", "passages")
    return linked.withColumn("dialogue_id", F.hex("dialogue_id"))


def format_dialogues(
    linked: DataFrame,
    max_messages: int = 256,
    template: str = CHAT_TEMPLATE,
    markers: Sequence[str] = CHAT_MARKERS,
) -> DataFrame:
    """Return one row per ``link_replies`` dialogue, with ``turns`` and ``text`` in reply order.

    Dialogues longer than ``max_messages`` are split across rows, numbered by ``part``.
    ``template`` is formatted with a role and a text. Any ``markers`` in either are escaped with a
    space after their first character, so that a message cannot inject a turn. ``follows_turn`` is
    the turn that the row's first message replies to. ``n_quoting`` counts messages linked by a
    quote, and ``n_unmatched`` counts messages whose stripped quotes matched no earlier message.

    Null roles become ``UNKNOWN_ROLE``, and an empty text yields an empty turn. Texts are never
    truncated. Duplicates and ties are already resolved by ``link_replies``. Other columns are
    ignored, and empty input yields empty output.
    """

    def escape_markers(text: Column) -> Column:
        for marker in markers:
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    role = F.translate(F.coalesce("role", F.lit(UNKNOWN_ROLE)), "\r\n", "  ")
    rendered = F.format_string(
        template, escape_markers(role), escape_markers(F.col("text"))
    )
    message = F.struct("reply_no", "turn", "parent_turn", rendered.alias("text"))
    part = F.expr(f"reply_no DIV {max_messages:d}").alias("part")
    dialogues = linked.groupBy("conv_id", "dialogue_id", part).agg(
        F.sort_array(F.collect_list(message)).alias("messages"),
        F.count_if("quotes_parent").alias("n_quoting"),
        F.count_if(~F.col("quotes_parent") & (F.col("n_quoted_lines") > 0)).alias(
            "n_unmatched"
        ),
    )
    return dialogues.withColumns(
        {
            "follows_turn": F.col("messages")[0]["parent_turn"],
            "turns": F.col("messages.turn"),
            "text": F.array_join("messages.text", ""),
        }
    ).drop("messages")


def _parse_lines(text: Column) -> Column:
    """Parse each line into ``(depth, body)``. A quoted line's body excludes its quote prefix."""

    def parse_line(line: Column) -> Column:
        def split_prefix(prefix: Column) -> Column:
            depth = F.length(prefix) - F.length(F.replace(prefix, F.lit(">")))
            body = F.when(depth > 0, F.substr(line, F.length(prefix) + 1)).otherwise(
                line
            )
            return F.struct(depth.alias("depth"), body.alias("body"))

        return let(F.regexp_extract(line, _QUOTE_PREFIX, 0), split_prefix)

    def parse_code_line(line: Column) -> Column:
        return F.struct(F.lit(0).alias("depth"), line.alias("body"))

    def parse_blocks(blocks: Column) -> Column:
        def parse_block(block: Column, i: Column) -> Column:
            is_code = (i % 2 == 1) & (i < F.size(blocks) - 1)
            lines = F.split(block, "\n")
            return F.when(is_code, F.transform(lines, parse_code_line)).otherwise(
                F.transform(lines, parse_line)
            )

        return F.flatten(F.transform(blocks, parse_block))

    # Prepend a newline so that a fence on the first line also matches.
    text = F.concat(F.lit("\n"), F.replace(text, F.lit("\r\n"), F.lit("\n")))
    return let(F.split(text, _BEFORE_FENCE), parse_blocks)


def _strip_quoted_lines(lines: Column) -> Column:
    """Return the message text without quoted lines and their attribution lines."""

    def is_attribution(i: Column) -> Column:
        next_line = F.get(lines, i + 1)
        is_blank = (next_line["depth"] == 0) & (F.trim(next_line["body"]) == "")
        following = F.when(is_blank, F.get(lines, i + 2)).otherwise(next_line)
        matches_pattern = (lines[i]["depth"] == 0) & lines[i]["body"].rlike(
            _ATTRIBUTION
        )
        return F.when(following["depth"] > 0, matches_pattern).otherwise(False)

    def should_keep(line: Column, i: Column) -> Column:
        is_start = [
            x["body"].rlike(_ATTRIBUTION_START) for x in (line, F.get(lines, i + 1))
        ]
        return (
            (line["depth"] == 0)
            & ~is_attribution(i)
            & ~(is_attribution(i + 1) & is_start[0] & ~is_start[1])
        )

    return F.btrim(
        F.array_join(F.filter(lines, should_keep)["body"], "\n"),
        F.lit(ASCII_WHITESPACE),
    )


def _hash_passages(lines: Column, min_chars: int) -> Column:
    """Return the distinct ``(depth, hash, n_chars)`` of all lines and same-depth paragraphs."""

    def build_passage(depth: Column, text: Column) -> Column:
        return F.struct(
            depth.alias("depth"),
            F.xxhash64(text).alias("hash"),
            F.length(text).alias("n_chars"),
        )

    def build_passages(normalised: Column) -> Column:
        def mark_start(text: Column, i: Column) -> Column:
            same_depth = F.get(lines, i - 1)["depth"] == lines[i]["depth"]
            is_continuation = F.coalesce(
                same_depth & (F.get(normalised, i - 1) != ""), F.lit(False)
            )
            return F.when(~is_continuation, i)

        def hash_paragraphs(starts: Column) -> Column:
            def hash_paragraph(start: Column, i: Column) -> Column:
                end = F.coalesce(F.get(starts, i + 1), F.size(normalised))
                joined = F.array_join(F.slice(normalised, start + 1, end - start), "")
                return build_passage(lines[start]["depth"], joined)

            return F.transform(starts, hash_paragraph)

        line_passages = F.zip_with(
            lines, normalised, lambda line, text: build_passage(line["depth"], text)
        )
        return F.concat(
            line_passages,
            let(F.array_compact(F.transform(normalised, mark_start)), hash_paragraphs),
        )

    # Used instead of ``array_distinct``, which is quadratic on arrays of structs.
    def deduplicate_sorted(passages: Column) -> Column:
        return F.filter(
            passages, lambda passage, i: ~passage.eqNullSafe(F.get(passages, i - 1))
        )

    normalised = F.transform(
        lines,
        lambda line: F.lower(F.regexp_replace(line["body"], r"[^\p{L}\p{N}]+", "")),
    )
    long_passages = F.filter(
        let(normalised, build_passages), lambda passage: passage["n_chars"] >= min_chars
    )
    return let(F.sort_array(long_passages), deduplicate_sorted)


def _order_by_thread(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages and number them within each thread.

    Returns ``row``, ``thread``, ``key``, ``message`` and the ``previous`` message. A message is a
    ``(no, turn, row)`` struct, so it sorts by its number within the thread.
    """
    order_by = ["undated", "turn", "key"]
    threaded = parsed.withColumns(
        {"thread": F.struct("conv_id"), "undated": F.isnull("turn")}
    )
    deduplicated = threaded.groupBy("thread", *order_by).agg(F.min("row").alias("row"))
    row_number = F.col("row_no")
    previous = F.struct((row_number - 1).alias("no"), "previous.turn", "previous.row")
    return in_sliced_sequence(
        deduplicated, ["thread"], order_by, ["turn", "row"]
    ).select(
        "row",
        "thread",
        "key",
        F.struct(row_number.alias("no"), "turn", "row").alias("message"),
        F.when(row_number > 1, previous).alias("previous"),
    )


def _find_quoted_parents(passages: DataFrame) -> DataFrame:
    """Return ``(row, origin)`` for each message that quotes an earlier one."""
    origins = (
        passages.filter(F.col("depth") == 0)
        .groupBy("thread", "hash")
        .agg(F.min("message").alias("origin"))
    )
    priority = F.struct(-F.col("depth"), "n_chars", "origin")
    return (
        splittable_join(
            passages.filter(F.col("depth") > 0), origins, ["thread", "hash"]
        )
        .filter(F.col("origin.no") < F.col("message.no"))
        .groupBy("message.row", "origin", "depth")
        .agg(F.sum("n_chars").alias("n_chars"))
        .groupBy("row")
        .agg(F.max_by("origin", priority).alias("origin"))
    )


def _assign_dialogue_positions(replies: DataFrame) -> DataFrame:
    """Compute ``(row, dialogue_id, reply_no)`` by pointer doubling along chains of first replies.

    ``above`` points to the ancestor ``reply_no`` positions earlier. Each pass replaces it with that
    ancestor's pointer, so the number of passes is logarithmic in the length of the longest
    dialogue. No two unresolved messages point to the same ancestor, so the join is not skewed.
    """
    by_parent = replies.filter(F.isnotnull("parent")).groupBy("parent")
    edges = by_parent.agg(F.min("message")["row"].alias("row")).select(
        "row", F.col("parent.row").alias("above")
    )
    is_resolved = F.isnull("above")
    state = replies.join(edges, "row", "left").select(
        "row",
        "above",
        F.when(is_resolved, F.col("key")).alias("dialogue_id"),
        (~is_resolved).cast("bigint").alias("reply_no"),
    )
    resolved = []
    for pass_no in count():
        state = materialize_pass(state, pass_no)
        resolved.append(state.filter(is_resolved))
        pending = state.filter(~is_resolved)
        if pending.isEmpty():
            return union_all(resolved).drop("above")
        ancestors = union_all([*resolved, pending]).select(
            F.col("row").alias("above"),
            F.struct("above", "dialogue_id", "reply_no").alias("seen"),
        )
        reply_no = (F.col("reply_no") + F.col("seen.reply_no")).alias("reply_no")
        joined = pending.join(ancestors, "above")
        state = joined.select("row", "seen.above", "seen.dialogue_id", reply_no)
