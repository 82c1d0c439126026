"""Chat messages carried as JSON text: parsing, reject routing and JSON arrays.

A message is one JSON object per line with the keys ``uid``, ``body``, ``name``,
``group_no``, ``group_desc``, ``group_name`` and ``time``. Parsing is strict JSON, done by
Spark's own JSON reader (``from_json``) so it runs in the JVM with no Python in the path.
Lines that are not messages never fail the job; they are routed to a rejects DataFrame
with the first reason that applies:

    blank      the line is empty or holds only spaces, tabs, CR or LF
    malformed  not valid JSON, or valid JSON that is not an object
    no_uid     uid absent, null or the empty string
    no_body    body absent or null (a ``content`` key does not stand in for it)

Field rules: absent keys and JSON nulls read as null; a non-string value is kept as its
JSON text (a number keeps its digits); unknown keys are ignored; the raw line travels
beside the parsed fields unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import with_column_once

MESSAGE_FIELDS = ("uid", "body", "name", "group_no", "group_desc", "group_name", "time")

_CORRUPT = "_corrupt_record"

# Reader options for strict JSON: everything Jackson can relax is switched off.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

MESSAGE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in MESSAGE_FIELDS]
)
_END = "end of message"
_WRAPPER_SCHEMA = T.StructType([
    T.StructField("message", MESSAGE_SCHEMA), T.StructField(_END, T.StringType()),
    T.StructField(_CORRUPT, T.StringType()),
])

# A JSON number, and what can stand before it: anything but numbers, and whole strings.
_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(' + _NUMBER + ")"
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+")'
# A member whose digits the parser would rewrite: 1.50, 1e3 or -0.
_REWRITTEN = r'"[ \t\r\n]*:[ \t\r\n]*(?:-?[0-9]+[.eE]|-0)'

REJECT_REASONS = ("blank", "malformed", "no_uid", "no_body")


def _alone(text: Column, read) -> Column:
    """``read(wrapped)["message"]`` if ``text`` is one JSON value and nothing else, otherwise null.

    The parser stops after the first complete value. So the text is read as a member of a
    wrapper, whose own last member is only found when nothing else follows the text, and
    which has no third member unless the text brings one along. That member holds a hash of
    the text, so the text cannot bring the member itself.
    """
    mark = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit('{"message":'), text, F.lit(f',"{_END}":"'), mark, F.lit('"}'))
    return F.transform(F.array(read(wrapped)), lambda r: F.when(
        r[_CORRUPT].isNull() & (r[_END] == mark) & (F.size(F.json_object_keys(wrapped)) == 2), r["message"]))[0]


def _message(text: Column) -> Column:
    return _alone(text, lambda wrapped: F.from_json(wrapped, _WRAPPER_SCHEMA, STRICT_JSON_OPTIONS))


def _numbers_as_text(text: Column) -> Column:
    """JSON ``text`` with its numbers in quotes, or null if the parser keeps them as they are."""
    return F.when(text.rlike(_REWRITTEN), F.regexp_replace(text, _UP_TO_NUMBER, '$1"$2"'))


def _with_digits(text: Column, quoted: Column) -> Column:
    """The message in ``text``, with the numbers that ``quoted`` has as text; both are read by one parser."""
    def merged(readings: Column) -> Column:
        message, digits = readings[0], readings[1]
        return F.when(message.isNotNull(), F.struct(*[
            F.when(digits[f].rlike(rf"\A{_NUMBER}\z"), digits[f]).otherwise(message[f]).alias(f) for f in MESSAGE_FIELDS]))

    return F.transform(F.array(F.transform(F.array(text, quoted), _message)), merged)[0]


def parse_message(raw: Column) -> Column:
    """Parse one JSON text into a struct of the message fields; null unless it is one object."""
    return _with_digits(raw, _numbers_as_text(raw))


def reject_reason(raw: Column, parsed: Column) -> Column:
    """The first reject reason that applies to a line, or null for a usable message."""
    return (
        F.when(raw.rlike(r"\A[ \t\r\n]*\z"), F.lit("blank"))
        .when(parsed.isNull(), F.lit("malformed"))
        .when(parsed["uid"].isNull() | (parsed["uid"] == F.lit("")), F.lit("no_uid"))
        .when(parsed["body"].isNull(), F.lit("no_body"))
    )


def classify_messages(df: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Add the parsed message fields and a ``reason`` column (null for good messages).

    The parse happens once per line. It is produced by a one-element generator
    (``explode`` of a one-item array), because a plain projection would let the optimizer
    push the later ``reason`` filters below it and inline ``from_json`` into them, parsing
    every line once per use.
    """
    parsed = F.col("__msg")
    out = with_column_once(df, "__msg", parse_message(F.col(raw_col)))
    out = out.withColumn("reason", reject_reason(F.col(raw_col), parsed))
    return out.select(
        *[F.col(c) for c in df.columns],
        *[parsed[f].alias(f) for f in MESSAGE_FIELDS],
        "reason",
    )


def split_messages(
    df: DataFrame, key_cols: list[str], raw_col: str = "raw"
) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (messages, rejects).

    messages: key columns, the seven message fields, then the raw line.
    rejects:  key columns, the raw line and the reason.
    """
    classified = classify_messages(df, raw_col)
    messages = classified.where(F.col("reason").isNull()).select(
        *key_cols, *MESSAGE_FIELDS, raw_col
    )
    rejects = classified.where(F.col("reason").isNotNull()).select(
        *key_cols, raw_col, "reason"
    )
    return messages, rejects


def scan_messages(export: DataFrame) -> DataFrame:
    """Export lines (line_id, raw) to messages, one row per accepted line."""
    return split_messages(export, ["line_id"])[0]


def scan_rejects(export: DataFrame) -> DataFrame:
    """Export lines (line_id, raw) that are not messages, with the first reason."""
    return split_messages(export, ["line_id"])[1]


def distinct_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per arrival_id: a redelivered record is identical in all columns.

    Dropping duplicates on the key alone (rather than on every column) keeps the shuffle
    small: only the key is hashed and the first copy is kept.
    """
    return arrivals.dropDuplicates(["arrival_id"])


def scan_chat_messages(arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Arriving records (arrival_id, arrived_at, raw) to (chat messages, rejects)."""
    return split_messages(distinct_arrivals(arrivals), ["arrival_id", "arrived_at"])


def unnest_json_arrays(bundles: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Bundles of JSON arrays to one row per object element.

    A payload that is not one strict JSON array gives no rows; elements that are not
    objects (numbers, strings, null) are skipped but still count for ``pos``. Each array
    element is first read back as its own JSON text (``array<string>``), which keeps one
    bad element from nulling the whole array, then parsed with the message rules. Strings
    lose their quotes in that; a second read, of the payload with a letter put in front of
    every string, tells them from objects.
    """
    schema = T.StructType([
        T.StructField("message", T.ArrayType(T.StringType())), T.StructField(_END, T.StringType()),
        T.StructField(_CORRUPT, T.StringType()),
    ])

    def elements(text: Column) -> Column:
        return _alone(text, lambda wrapped: F.from_json(wrapped, schema, STRICT_JSON_OPTIONS))

    payload = F.col(payload_col)
    arrays = bundles.where(payload.rlike(r"\A[ \t\r\n]*\[")).select(
        "bundle_id",
        F.arrays_zip(
            elements(payload).alias("text"),
            elements(F.regexp_replace(payload, _STRING, '"s$1')).alias("kind"),
            F.coalesce(elements(_numbers_as_text(payload)), F.array()).alias("quoted"),
        ).alias("elements"),
    )
    objects = arrays.select("bundle_id", F.posexplode("elements").alias("pos", "el")).where(F.col("el.kind").startswith("{"))
    parsed = with_column_once(objects, "message", _with_digits(F.col("el.text"), F.col("el.quoted")))
    return parsed.select("bundle_id", F.col("pos").cast("int").alias("pos"), "message.*")


def message_json(null_fields: bool = True) -> Column:
    """A JSON object holding the seven message fields, writing nulls unless told not to."""
    return F.to_json(
        F.struct(*[F.col(f) for f in MESSAGE_FIELDS]),
        {"ignoreNullFields": "false" if null_fields else "true"},
    )


def export_json(messages: DataFrame) -> DataFrame:
    """One JSON object per message, null fields spelled out."""
    return messages.select("line_id", message_json().alias("json"))


def export_json_arrays(messages: DataFrame, chunk_lines: int = 4096) -> DataFrame:
    """One JSON array per export file, its objects in line order, nulls spelled out.

    The output row for a file holds the whole file's messages by definition. The work up
    to that row is spread: objects are rendered to JSON and sorted within line ranges of
    ``chunk_lines`` lines in parallel (a partial aggregation), and the final step per file
    only concatenates its ordered chunk strings.
    """
    rendered = messages.select(
        "file_name",
        F.floor(F.col("line_id") / F.lit(chunk_lines)).alias("chunk"),
        "line_id",
        message_json().alias("json"),
    )
    chunks = rendered.groupBy("file_name", "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("line_id", "json"))), lambda e: e["json"]),
            ",",
        ).alias("part"),
    )
    per_file = chunks.groupBy("file_name").agg(
        F.sum("n").alias("messages"),
        F.sort_array(F.collect_list(F.struct("chunk", "part"))).alias("parts"),
    )
    return per_file.select(
        "file_name",
        F.col("messages").cast("bigint").alias("messages"),
        F.concat(
            F.lit("["),
            F.array_join(F.transform("parts", lambda e: e["part"]), ","),
            F.lit("]"),
        ).alias("json"),
    )
