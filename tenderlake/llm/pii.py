"""Detect and mask PII by bootstrapped contextual extraction, using only Spark SQL.

Validated email addresses, IP addresses, card numbers and phone numbers are the seed entities. The
words around a mention form its lexical patterns, which defines a bipartite graph of patterns and
instances. Each iteration scores patterns by their instances, and instances by their reliable
patterns. For example, ``card number _``, learned from valid cards, matches a mistyped card number;
that instance then adds weight to its other contexts, which in turn match more instances.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    decode,
    desc,
    element_at,
    encode,
    explode,
    expr,
    floor,
    forall,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from tenderlake.operators.joins import LookupTable
from tenderlake.session import checkpoint

# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and avoid stack overflows on very long runs of digits or letters.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Candidate identifiers: six or more non-space characters that include a digit or an at sign.
_CANDIDATE = "candidate"
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}._@/+-])(?=[\p{L}._/+-]*+[0-9@])[\p{L}\p{N}._@/+-]{5,}[\p{L}\p{N}]"
)
# Keywords that precede identifiers with no format to validate against.
CONTEXT_KEYWORDS = {
    "token": "secret",
    "secret": "secret",
    "password": "secret",
    "api key": "secret",
    "ssn": "id",
    "passport number": "id",
    "account number": "id",
    "iban": "id",
}
# UTF-32 is fixed-width, so spans can be sliced without scanning the text. The BOM sets byte order.
_WIDE = "UTF-32"
_WIDE_BYTES = 4
_WIDE_MARK = b"\x00\x00\xfe\xff"
_ROW_KEY_COLUMNS = ["_id", "_text_hash"]


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern is reliable if it matches at least ``min_support`` distinct known instances of one
    kind, and they account for at least ``min_confidence`` of all its instances. ``cues`` are one-
    or two-word left contexts that are trusted from the start.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.7
    cues: Mapping[str, str] = field(default_factory=CONTEXT_KEYWORDS.copy)


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``(start, end, kind, seed, confidence)``, per row.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start and then by
    kind in ``SEED_PATTERNS`` order. Seeds of the same kind never overlap. Discovered spans never
    overlap another span, and have kinds such as ``likely_card``.

    Null or empty text has no spans. Texts are not truncated. Duplicate rows each get their spans
    but do not affect pattern learning. Null ids are passed through, other columns are ignored, and
    empty input yields no rows.
    """
    return _with_spans(docs.select("doc_id", "text"), config).select(
        "doc_id", col("_spans").alias("spans")
    )


def mask_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span found by ``find_personal_data`` with a tag such as ``<EMAIL>``.

    Overlapping spans are merged under the first span's tag. Null text stays null, and all other
    columns are unchanged. The cost is linear in text length, regardless of the number of spans.
    """
    packed = docs.select("doc_id", "text", struct("*").alias("_original"))
    spans, text = col("_spans"), col("text")

    def mask_text(inputs: Column) -> Column:
        utf32_text = inputs["wide"]
        max_ends = inputs["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            raw_bytes = substr(
                utf32_text, start * _WIDE_BYTES + 1, (end - start) * _WIDE_BYTES
            )
            return decode(concat(lit(_WIDE_MARK), raw_bytes), _WIDE)

        def mask_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            tag = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        tail = slice_text(element_at(max_ends, -1), octet_length(text))
        return concat(concat_ws("", transform(spans, mask_span)), tail)

    utf32_text = encode(make_valid_utf8(text), _WIDE).alias("wide")
    max_ends = _prefix_scan(spans["end"], greatest).alias("reach")
    masked_text = when(
        size(spans) > 0, _bind_once(struct(utf32_text, max_ends), mask_text)
    )
    masked_row = col("_original").withField("text", masked_text.otherwise(text))
    return _with_spans(packed, config).select(masked_row.alias("row")).select("row.*")


def _with_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Add ``_spans`` to ``docs``. The join key includes a text hash, as ids may not be unique."""
    row_id = coalesce(col("doc_id").cast("long"), lit(0))
    docs = docs.withColumns({"_id": row_id, "_text_hash": xxhash64("text")})
    mentions = checkpoint(_extract_mentions(docs))
    is_seed = col("kind") != _CANDIDATE

    seeds = mentions.where(is_seed).withColumn("confidence", lit(1.0))
    instances = LookupTable(_bootstrap_instances(mentions, config), ["instance"])
    discovered = instances.join(mentions.where(~is_seed).drop("kind"), "inner")
    discovered = discovered.withColumn("kind", concat(lit("likely_"), "kind"))

    kind_rank = array_position(lit(list(SEED_PATTERNS)), col("kind"))
    span = struct("start", "end", "kind", (kind_rank > 0).alias("seed"), "confidence")
    sorted_spans = sort_array(
        collect_list(struct("start", kind_rank, span.alias("span")))
    )
    spans = (
        seeds.unionByName(discovered)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(sorted_spans["span"].alias("_spans"))
    )
    joined = LookupTable(spans, _ROW_KEY_COLUMNS).join(docs, "left", unique=True)
    return joined.withColumn("_spans", coalesce("_spans", F.array()))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda."""
    return transform(F.array(value), func)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative values in log2(n) stride-doubling passes."""

    def scan_pass(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(array: Column) -> Column:
        max_exponent = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), max_exponent), array, scan_pass)

    return _bind_once(values.cast("array<int>"), scan)


def _extract_matches(kind: str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with their offsets and surrounding text."""

    def build_matches(parts: Column) -> Column:
        values, gaps = parts["found"], parts["gaps"]

        def build_match(end: Column, i: Column) -> Column:
            return struct(
                lit(kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(_prefix_scan(segment_lengths, lambda a, b: a + b), build_match)

    def add_context(values: Column) -> Column:
        gaps = when(size(values) > 0, split("text", pattern, -1))
        return _bind_once(
            struct(values.alias("found"), gaps.alias("gaps")), build_matches
        )

    return _bind_once(regexp_extract_all("text", lit(pattern), 0), add_context)


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")

    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (1 + i % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255),
        )
        .when(kind == "card", length(digits).between(14, 19) & passes_luhn)
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(True)
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's context patterns from the nearest words, at any distance.

    The patterns are the previous word, the previous two words, and the previous and next words.
    """
    before = reverse(regexp_extract(reverse(before), r"\A(?:\P{L}*+\p{L}*+){2}", 0))
    left_words = regexp_extract_all(lower(before), lit(r"\p{L}+"), 0)
    after = regexp_extract(after, r"\p{L}++", 0)
    right_words = regexp_extract_all(lower(after), lit(r"\p{L}+"), 0)
    last = try_element_at(left_words, lit(-1))
    second_last = try_element_at(left_words, lit(-2))
    return array_compact(
        F.array(
            concat(last, lit(" _")),
            concat(second_last, lit(" "), last, lit(" _")),
            concat(last, lit(" _ "), get(right_words, 0)),
        )
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return seeds and the candidates that overlap no seed, with instance hashes and patterns."""
    regex_by_kind = SEED_PATTERNS | {_CANDIDATE: _CANDIDATE_PATTERN}
    matches = concat(
        *(_extract_matches(kind, pattern) for kind, pattern in regex_by_kind.items())
    )
    mentions = (
        docs.where(col("text").rlike("[0-9@]"))
        .select(*_ROW_KEY_COLUMNS, inline(matches))
        .where(_is_valid(col("kind"), col("value")))
        .select(
            *_ROW_KEY_COLUMNS,
            "kind",
            "start",
            "end",
            xxhash64(lower("value")).alias("instance"),
            _context_patterns(col("before"), col("after")).alias("patterns"),
        )
        .repartition(*_ROW_KEY_COLUMNS)
        .dropDuplicates([*_ROW_KEY_COLUMNS, "kind", "start"])
    )
    is_seed = col("kind") != _CANDIDATE
    asc_window = Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy("start")
    desc_window = Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy(desc("start"))
    overlaps_seed = (
        F.max(when(is_seed, col("end"))).over(asc_window) > col("start")
    ) | (F.min(when(is_seed, col("start"))).over(desc_window) < col("end"))
    should_keep = is_seed | ~coalesce(overlaps_seed, lit(False))
    return mentions.withColumn("kept", should_keep).where("kept").drop("kept")


def _bootstrap_instances(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``instance``, ``kind`` and ``confidence`` for seed and discovered instances.

    Edges are deduplicated, so an instance counts once per pattern however often it occurs. Both
    sides of each join are materialized, which lets adaptive query execution split skewed keys.
    """
    edges = checkpoint(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    )
    cue_map = create_map(
        *(
            lit(item)
            for keyword, kind in config.cues.items()
            for item in (f"{keyword} _", kind)
        )
    ).cast("map<string,string>")
    full_confidence = lit(1.0).alias("confidence")
    initial_instances = (
        mentions.where(col("kind") != _CANDIDATE)
        .select("instance", "kind", full_confidence)
        .union(
            edges.select(
                "instance", try_element_at(cue_map, "pattern"), full_confidence
            ).dropna()
        )
    )

    def keep_highest_confidence(scored: DataFrame) -> DataFrame:
        best = F.max(struct("confidence", "kind")).alias("best")
        return checkpoint(
            scored.groupBy("instance").agg(best).select("instance", "best.*")
        )

    known_instances = keep_highest_confidence(initial_instances)
    for _ in range(config.iterations):
        pattern_stats = (
            edges.join(known_instances, "instance", "left")
            .groupBy("pattern", "kind")
            .agg(
                count(lit(1)).alias("n"),
                zeroifnull(F.sum("confidence")).alias("weight"),
            )
            .groupBy("pattern")
            .agg(
                F.sum("n").alias("total"),
                F.max(struct("weight", "n", "kind")).alias("best"),
            )
        )
        reliable_patterns = checkpoint(
            pattern_stats.where(col("best.n") >= config.min_support)
            .select(
                "pattern", "best.kind", expr("best.weight / total").alias("confidence")
            )
            .where(col("confidence") >= config.min_confidence)
        )
        if reliable_patterns.isEmpty():
            break
        extracted = edges.join(reliable_patterns, "pattern").select(
            "instance", "kind", "confidence"
        )
        known_instances = keep_highest_confidence(
            known_instances.unionByName(extracted)
        )
    return known_instances
