"""Removal of lines that an earlier line repeats, word for word or nearly.

Two lines are near when one word inserted, left out or replaced turns one into
the other. Such lines become equal when a suitable word is deleted from one or
both, so every line offers itself and all its variants with one word deleted
as hashed keys, and lines meet where keys are equal. A line can only have a
near one if another line has the same first or second half; others offer none.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulecast.llm.tables import scratch, staged
from rulecast.llm.words import WHITE


#: Scripts written without blanks between words: each character counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def spaced(line: Column) -> Column:
    """A tidy line with blanks between all its words."""
    edges = f"(?<={UNSPACED})(?=[^ ])|(?<=[^ ])(?={UNSPACED})"
    # Looking up scripts is slow, so most lines are told apart by their highest character.
    has_some = (F.octet_length(line) > F.char_length(line)) & line.rlike(r"[\u0E00-\x{10FFFF}]") & line.rlike(UNSPACED)
    return F.when(has_some, F.regexp_replace(line, edges, " ")).otherwise(line)


def tidy(line: Column) -> Column:
    """A line's words joined by single blanks. Most lines are so already."""
    odd = reduce(Column.__or__, [F.contains(line, F.lit(c)) for c in ("  ", "\t", "\r", "\v", "\f")])
    return F.trim(F.when(odd, F.regexp_replace(line, WHITE, " ")).otherwise(line))


def has_words(line: Column, least: int) -> Column:
    """True for tidy lines of `least` words or more; looks no further than that."""
    return F.substring_index(line, " ", least - 1) != line


def one_edit_apart(a: Column, b: Column) -> Column:
    """True if inserting, leaving out or replacing at most one word makes the lists equal."""
    longer = F.greatest(F.size(a), F.size(b))

    def shared_start(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: ~p.eqNullSafe(q)), True)
        return F.when(differs == 0, longer).otherwise(differs - 1)

    return shared_start(a, b) + shared_start(F.reverse(a), F.reverse(b)) >= longer - 1


def halves(line: Column, words: Column) -> Column:
    """Keys of the halves of a spaced line of so many words, of which near lines share at least one.

    Near lines differ by one word in length at most, so each line is also cut
    as if it were the one with a word more.
    """
    keys = []
    for length in (words, words - 1):
        half = F.floor(length / 2).cast("int")
        keys.append(F.xxhash64(F.lit("start"), length, F.call_function("substring_index", line, F.lit(" "), half)))
        keys.append(F.xxhash64(F.lit("end"), length, F.call_function("substring_index", line, F.lit(" "), (half - length).cast("int"))))
    return F.array(*keys)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often lambdas in `body` use it."""
    return F.transform(F.array(value), body)[0]


def xored(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def line_print(words: Column) -> Column:
    """A hash of words and their places, comparable with those of `prints_without`."""
    return xored(F.transform(words, lambda word, i: F.xxhash64(word, i))).bitwiseXOR(F.xxhash64(F.lit(-1)))


def prints_without(words: Column) -> Column:
    """For each word, the hash of the line without it.

    From one to the next, one word comes back and another goes. These steps add
    up in parts, so that lines of many thousand words take little time.
    """
    steps = F.transform(words, lambda word, i: F.xxhash64(word, i - 1).bitwiseXOR(F.xxhash64(F.get(words, i - 1), i - 1)))
    size = F.greatest(F.lit(8), F.ceil(F.pow(F.size(words), F.lit(1 / 3))).cast("int"))
    last = F.floor((F.size(words) - 1) / size).cast("int")
    parts = bound(steps, lambda all: F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(all, k * size + 1, size)))
    first = xored(F.transform(words, lambda word, i: F.xxhash64(word, i - 1)))

    def running(totals: Column) -> Column:
        def of_part(part: Column, k: Column) -> Column:
            before = xored(F.slice(totals, F.lit(2), k)).bitwiseXOR(totals[0])
            return bound(before, lambda x: F.transform(part, lambda _, i: xored(F.slice(part, F.lit(1), i + 1)).bitwiseXOR(x)))

        return F.flatten(F.transform(parts, of_part))

    return bound(F.concat(F.array(first), F.transform(parts, xored)), running)


def near_lines(lines: DataFrame, near_words: int, near_chars: int, staged: Callable[[DataFrame, str], DataFrame] = staged) -> DataFrame:
    """Keys of spaced lines (key, line, chars, place) that are near a line with a smaller place.

    `staged` writes the tables that the result is read from.
    """
    words = F.split("line", " ")
    # Words as numbers: variants hash them over and over.
    codes = F.transform(words, lambda word: F.xxhash64(word))
    count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "))) + 1
    keyed = lines.where(F.contains("line", F.lit(" "))).select("key", F.explode(halves(F.col("line"), count)).alias("half"))
    short = F.xxhash64("key")
    shared = keyed.groupBy("half").agg(F.min(short).alias("low"), F.max(short).alias("high")).where("low < high")
    some = keyed.join(staged(shared.select("half"), "halves"), "half").select("key").distinct()
    some = lines.join(staged(some, "keys"), "key")
    # What is left of a line of few words without one of them.
    rest = F.transform(words, lambda word: F.col("chars") - F.char_length(word))
    rest = F.when(F.size(words) < near_words, rest)
    some = staged(some.select("key", codes.alias("words"), rest.alias("rest"), F.struct("place", "key").alias("line")), "near")

    variants = some.select("line", "rest", F.posexplode(prints_without(F.col("words"))).alias("at", "variant"))
    enough = F.col("rest").isNull() | (F.get("rest", F.col("at")) > near_chars)
    variants = staged(variants.where(enough).drop("rest"), "variants")
    whole = some.select("line", line_print(F.col("words")).alias("variant"))
    earliest = lambda rows, *keys: rows.groupBy(*keys).agg(F.min("line").alias("other"))
    met = [
        variants.join(earliest(variants, "variant", "at"), ["variant", "at"]),  # a word replaced
        variants.join(earliest(whole, "variant"), "variant"),  # a word more
        whole.join(earliest(variants, "variant"), "variant"),  # a word less
    ]
    pairs = reduce(DataFrame.union, [m.where("other.place < line.place").select("line.key", F.col("other.key").alias("other")) for m in met])
    texts = some.select("key", "words")
    return (
        pairs.distinct()
        .join(texts, "key")
        .join(texts.select(F.col("key").alias("other"), F.col("words").alias("other_words")), "other")
        .where(one_edit_apart(F.col("words"), F.col("other_words")))
        .select("key")
        .distinct()
    )


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    near_words: int = 10,
    near_chars: int = 40,
    removed_col: str = "lines_removed",
) -> DataFrame:
    """Keep the earliest of lines that are equal or near.

    Earliest is by id (null last), then by place in the text. Lines are equal
    if their words are; empty lines always stay. Near lines of under
    `near_words` words must have `near_chars` characters in common besides the
    word that differs. A line goes whole or not at all. Nearness is judged on
    the input: a line goes if any earlier one is near, even one that goes itself.

    Null text stays null. Rows with equal id and text are one document here and
    keep the same lines. Returns the input's columns with the text shortened,
    and `removed_col`, the number of lines left out.
    """
    # All columns travel in one, so none can clash with the names used here.
    read = docs.select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).withColumn("of", F.xxhash64(F.col("id").cast("string"), "text"))
    lines = (
        read.select("id", "of", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .select("id", "of", "at", tidy(F.col("line")).alias("line"))
        .where("line != ''")
        .withColumn("key", F.unhex(F.md5("line")))
        .withColumn("place", F.struct(F.col("id").isNull().alias("last"), "id", "of", "at"))
    )
    distinct = lines.groupBy("key", "line").agg(F.min("place").alias("place"), F.count("*").alias("n"))
    distinct = distinct.select("key", "n", "place", F.char_length("line").alias("chars"), spaced(F.col("line")).alias("parted"),
                               has_words(F.col("line"), near_words).alias("long"))
    with scratch(docs.sparkSession) as step:
        distinct = step(distinct, "lines")
        long = distinct.where(F.col("long") | (F.col("chars") >= near_chars)).select("key", F.col("parted").alias("line"), "chars", "place")
        with scratch(docs.sparkSession) as inner:
            near = step(near_lines(long, near_words, near_chars, inner).withColumn("near", F.lit(True)), "dropped")
        judged = distinct.select("key", "n", F.col("place").alias("first")).join(near, "key", "left").where("n > 1 OR near")
        gone = lines.select("key", "place").join(step(judged, "judged"), "key").where("near OR place != first")
        by_text = gone.groupBy("place.id", "place.of").agg(F.collect_set("place.at").alias("gone"))
        by_text = staged(by_text.withColumnsRenamed({"id": "gone_id", "of": "gone_of"}), "gone")

    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(left)
    columns = [text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns]
    return read.join(by_text, (F.col("of") == F.col("gone_of")) & F.col("id").eqNullSafe(F.col("gone_id")), "left").select(
        *columns, F.coalesce(F.array_size("gone"), F.lit(0)).alias(removed_col)
    )
