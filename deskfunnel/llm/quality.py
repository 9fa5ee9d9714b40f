"""Document quality rules: text statistics and per-host boilerplate removal.

Uses only built-in Spark functions, so no Python workers are needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    expr,
    flatten,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from deskfunnel.functions.columns import let_binding
from deskfunnel.llm.columns import text_or_empty, unique_column_name
from deskfunnel.operators.counted import SkewAwareTable
from deskfunnel.sources.scratch import materialize, staged

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_OTHER_WHITE_SPACE = "\t\n\v\f\r"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3
# An n-gram tag is a long with the start index in this many low bits and the hash in the high bits.
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is boilerplate if it appears in more than `max_line_docs` of a host's documents, or
    # in more than `max_line_share` of them and at least `min_line_docs`.
    max_line_docs: int = 50
    max_line_share: float = 0.1
    min_line_docs: int = 5
    # A document is flagged `depleted` if less than this share of its line characters remains.
    min_remaining_share: float = 0.5


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Add the `text_statistics` and `remove_boilerplate` columns, plus two quality flags.

    `base_failed` is true for texts with too few words or too many repeated words, including null
    and empty texts. `kept` is true when neither `base_failed` nor `depleted` is. Duplicate rows and
    other columns are preserved; existing output columns are overwritten.
    """
    metrics_df = remove_boilerplate(text_statistics(docs, text), rules, text, host)
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    failed = (col("n_words") < rules.min_words) | is_repetitive
    return metrics_df.withColumns(
        {"base_failed": failed, "kept": ~failed & ~col("depleted")}
    )


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts over the full text, splitting words on ASCII whitespace. Null texts get 0.

    - `n_words`: number of words.
    - `word_chars`: total code points in those words.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a word trigram that occurs more than once.
    """
    names = "content", "pieces", "words", "gaps", "lines", "tags", "windows"
    temp_cols = [unique_column_name(docs, name) for name in names]
    content, segments, words, n_spaces, lines, tags, ngrams = temp_cols
    # Store each intermediate result in its own column so that Spark evaluates it only once.
    prepared_df = (
        docs.withColumn(content, text_or_empty(text))
        .withColumn(segments, _split_on_whitespace(col(content)))
        .withColumns({words: array_remove(segments, ""), n_spaces: size(segments) - 1})
        .withColumn(tags, _sorted_ngram_tags(col(words)))
        .withColumn(ngrams, _candidate_duplicate_ngrams(col(words), col(tags)))
        .withColumn(
            lines,
            F.filter(split(content, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
        )
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(content) - col(n_spaces),
        "n_symbols": regexp_count(content, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col(ngrams)),
    }
    stats_df = prepared_df.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return stats_df.drop(*temp_cols)


def remove_boilerplate(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Add `clean_text`, `n_removed_lines`, `remaining_share` and `depleted`.

    Lines are compared by their lowercased letters, with all numbers treated as equal. Lines with
    no letters or digits are never removed. Each line counts once per document, and exact duplicate
    documents on a host count as one, so duplicating a page does not make it boilerplate. Null hosts
    form a single group, and null texts are treated as empty, with nothing removed.

    Only line hashes are shuffled for counting. The counts are then used to salt the joins, avoiding
    skew from large hosts, frequent lines and heavily duplicated pages.
    """
    content = text_or_empty(text)
    host_hash = xxhash64(host)
    page_hash = unhex(md5(concat_ws(" ", host_hash, content)))
    pages_df = docs.select(
        host_hash.alias("site"), page_hash.alias("page"), content.alias("text")
    )
    key, copies, removal = (
        unique_column_name(docs, name) for name in ("page", "copies", "cut")
    )
    with staged(_hash_lines(pages_df), "lines") as lines_df:
        removals_df = materialize(
            _cuts(lines_df, rules).toDF(key, copies, removal), "cuts"
        )
    df = SkewAwareTable(removals_df, [key], copies).join_to(
        docs.withColumn(key, page_hash), "left"
    )

    removed = coalesce(col(removal)["places"], array())
    remaining_share = coalesce(col(removal)["remaining"], lit(1.0))
    output_cols = {
        "clean_text": when(isnull(removal), content).otherwise(
            _remove_lines(content, removed)
        ),
        "n_removed_lines": size(removed).cast("long"),
        "remaining_share": remaining_share,
        "depleted": remaining_share < rules.min_remaining_share,
    }
    return df.withColumns(output_cols).drop(key, copies, removal)


def _split_on_whitespace(content: Column) -> Column:
    """Split on each ASCII whitespace character, keeping empty strings. Cheaper than a regex."""
    for char in _OTHER_WHITE_SPACE:
        content = replace(content, lit(char), lit(" "))
    return split(content, " ")


def _ngram_tail(words: Column, start: Column) -> list[Column]:
    """Return the n-gram's words after `start`. Trailing n-grams are truncated and never match."""
    return [get(words, start + offset) for offset in range(1, _NGRAM_SIZE)]


def _sorted_ngram_tags(words: Column) -> Column:
    """Return the packed (hash, start index) tag of every n-gram, sorted by hash."""

    def encode_tag(word: Column, start: Column) -> Column:
        ngram_hash = xxhash64(word, *_ngram_tail(words, start))
        return shiftleft(ngram_hash, _START_BITS).bitwiseOR(start)

    return sort_array(transform(words, encode_tag))


def _candidate_duplicate_ngrams(words: Column, tags: Column) -> Column:
    """Return the `text` and `start` of n-grams sharing a hash, with duplicates sorted together."""
    start_mask = lit((1 << _START_BITS) - 1).cast("long")

    def pair_if_same_hash(tag: Column, index: Column) -> Column:
        next_tag = get(tags, index + 1)
        same_hash = next_tag <= tag.bitwiseOR(start_mask)
        return when(same_hash, array(tag, next_tag)).otherwise(array())

    def decode_tag(tag: Column) -> Column:
        start = tag.bitwiseAND(start_mask).cast("int")
        text = concat_ws(" ", words[start], *_ngram_tail(words, start))
        return struct(text.alias("text"), start.alias("start"))

    candidate_tags = array_distinct(flatten(transform(tags, pair_if_same_hash)))
    return sort_array(transform(candidate_tags, decode_tag))


def _count_repeated_words(ngrams: Column) -> Column:
    def get_repeated_positions(left: Column, right: Column) -> Column:
        positions = [
            ngram["start"] + i for ngram in (left, right) for i in range(_NGRAM_SIZE)
        ]
        return when(left["text"] == right["text"], array(*positions))

    next_ngrams = F.slice(ngrams, 2, size(ngrams))
    repeated_positions = array_compact(
        zip_with(ngrams, next_ngrams, get_repeated_positions)
    )
    return size(array_distinct(flatten(repeated_positions)))


def _hash_lines(pages_df: DataFrame) -> DataFrame:
    """Return one row per page and line hash, with its `occurrences` and the page's `copies`."""
    split_df = pages_df.select("site", "page", split("text", "\n").alias("lines"))
    page_chars = length(concat_ws("", "lines")).alias("page_chars")
    lines_df = split_df.select("*", page_chars).select(
        "site", "page", "page_chars", posexplode("lines").alias("place", "text")
    )
    # Strip spaces with a literal replace first, because each regex match is expensive.
    normalised = regexp_replace(replace(lower("text"), lit(" ")), r"[^\p{L}\p{N}]+", "")
    line_hash = xxhash64(regexp_replace(normalised, r"\p{N}+", "0")).alias("line")
    occurrence = struct("place", length("text").alias("chars"))
    counts_df = lines_df.groupBy("site", "page", "page_chars", line_hash).agg(
        collect_set(occurrence).alias("occurrences"), F.count("*").alias("seen")
    )
    return counts_df.withColumn("copies", expr("seen DIV size(occurrences)")).drop(
        "seen"
    )


def _cuts(lines_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return one row per page that contains boilerplate.

    Each row has the page's `copies`, the line indices to remove (`places`) and the share of
    characters `remaining`.
    """
    sites_df = lines_df.groupBy("site").agg(count_distinct("page").alias("pages"))
    freq_df = (
        lines_df.filter(col("line") != xxhash64(lit("")))
        .groupBy("site", "line")
        .agg(F.count("*").alias("docs"))
        .filter(col("docs") >= min(rules.min_line_docs, rules.max_line_docs + 1))
    )
    threshold = least(lit(rules.max_line_docs), rules.max_line_share * col("pages"))
    joined_df = SkewAwareTable(
        materialize(sites_df, "sites"), ["site"], "pages"
    ).join_to(freq_df)
    frequent_df = joined_df.filter(col("docs") > threshold).drop("pages")
    boilerplate = SkewAwareTable(
        materialize(frequent_df, "boilerplate"), ["site", "line"], "docs"
    )

    removals_df = (
        boilerplate.join_to(lines_df, "left_semi")
        .select("page", "copies", "page_chars", inline("occurrences"))
        .groupBy("page", "copies", "page_chars")
        .agg(collect_list("place").alias("places"), F.sum("chars").alias("chars"))
    )
    remaining = (col("page_chars") - col("chars")) / col("page_chars")
    return removals_df.select(
        "page", "copies", struct("places", remaining.alias("remaining"))
    )


def _remove_lines(content: Column, line_indices: Column) -> Column:
    """Remove the lines at `line_indices`, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let_binding(split(content, "\n"), join_remaining_lines)
