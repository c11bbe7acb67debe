"""Finding benchmark passages in a corpus with a positional inverted index.

The texts are read once, into stored postings of (term, document, position). A test phrase is then looked up
rarest term first: that term's postings, less its offset in the phrase, are the only places where the phrase
can start. The second rarest term rules out nearly all of them, so the postings of common words are only
ever fetched for documents that very likely hold a match.

Words are runs of digits, letters and non-ASCII characters, with A to Z folded to lower case.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylab.llm.corpus import doc_id, pack_rows, text_hash, text_or_empty
from delaylab.llm.staging import StagingArea
from delaylab.operators.lookup import join_lookup, skew_aware_join
from delaylab.workspace import checkpoint

# The separators are listed one by one: Java tests such a class by table, ten times faster than a union of ranges.
WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
)
WINDOW_WORDS = 10
# No word is empty, so this term can mark the end of each document. Its position is the number of words.
END_TOKEN = ""


def build_inverted_index(
    docs: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """The index: ``term``, ``doc_no`` and ``position`` of every word, or of those in a stored ``vocabulary``.

    ``doc_no`` numbers the input rows, so store the result before searching it. Each row also has an ``END``
    posting, which alone carries its ``doc_id`` and ``text_hash``. An index without a vocabulary serves any
    later benchmark.
    """
    # In one struct with the row number, the hash is computed once per text. On its own it would be once per word.
    document = F.struct(
        F.monotonically_increasing_id().alias("doc_no"), doc_id(), text_hash()
    ).alias("document")
    words = F.posexplode(
        F.concat(_tokenize(F.col("text")), F.array(F.lit(END_TOKEN)))
    ).alias("position", "word")
    terms = (
        docs.select(document, text_or_empty())
        .select("document", words)
        .withColumn("term", _lowercase_ascii(F.col("word")))
    )
    if vocabulary is not None:
        terms = _filter_by_term_hash(terms, vocabulary)
    identity = [
        F.when(F.col("term") == END_TOKEN, F.col("document")[name]).alias(name)
        for name in ("doc_id", "text_hash")
    ]
    return terms.select("term", "document.doc_no", "position", *identity)


def build_vocabulary(benchmark: DataFrame) -> DataFrame:
    """The hashes of the terms that an index must hold to be searched for ``benchmark``."""
    end = benchmark.sparkSession.range(1, numPartitions=1).select(
        F.lit(END_TOKEN).alias("word")
    )
    words = end.union(benchmark.select(F.explode(_tokenize(text_or_empty()))))
    return _distinct_term_hashes(
        words.select(_lowercase_ascii(F.col("word")).alias("term"))
    )


def find_matches(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Every occurrence of a benchmark window in stored ``postings``.

    A window is ``window`` consecutive words of an item, or the whole of a shorter item. With ``slop`` 0 it
    must occur as an exact phrase. Otherwise it is a proximity match: counted from the window's rarest word,
    each other word may stand up to ``slop`` positions from its place.

    Returns ``doc_id``, ``item_id``, the window's ``item_start``, the words from ``start`` to before ``end``
    that the match covers in the document, and whether it is ``exact``.
    """
    with StagingArea("phrase-search") as staging:
        windows = staging.table(_build_benchmark_windows(benchmark, window))
        found = _intersect_postings(index, windows, slop, staging).join(
            _get_document_lengths(index), "doc_no"
        )
        matches = staging.join(
            found,
            windows.select("phrase", "item_id", "item_start").distinct(),
            ["phrase"],
        )
        return checkpoint(
            matches.select("doc_id", "item_id", "item_start", "start", "end", "exact")
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Per row: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` and the sorted ``item_ids`` that occur in it.

    ``n_hit`` counts the words inside any match, as ``find_matches`` defines them. Null and empty texts have
    no words, on either side. An item that is listed twice counts once, and one without an id hits words but
    is not listed. With an empty benchmark nothing is hit.
    """
    with StagingArea("contamination") as staging:
        windows = staging.table(_build_benchmark_windows(benchmark, window))
        index = staging.table(
            build_inverted_index(docs, staging.table(build_vocabulary(benchmark)))
        )
        found = staging.table(_intersect_postings(index, windows, slop, staging))

        owners = windows.select("phrase", "item_id").distinct()
        owned = staging.join(
            found.select("doc_no", "phrase").distinct(), owners, ["phrase"]
        )
        items = owned.groupBy("doc_no").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        hits = staging.lookup(_count_covered_words(found).join(items, "doc_no"))
        clean = {
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
        return checkpoint(
            _get_document_lengths(index)
            .join(hits, "doc_no", "left")
            .withColumns(clean)
            .drop("doc_no")
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """The rows in which no benchmark window occurs. Each row is judged by its own text, whatever its id."""
    keys = ["doc_id", "text_hash"]
    leaks = (
        find_contamination(docs, benchmark, window, slop)
        .filter(F.col("n_hit") > 0)
        .select(*keys)
        .distinct()
    )
    return join_lookup(pack_rows(docs, text_hash()), leaks, keys, "anti").select(
        "row.*"
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _lowercase_ascii(word: Column) -> Column:
    """``lower`` is much the faster, but it would also change letters beyond ASCII.

    The result is declared never to be null; otherwise joins compute it a second time, for a null check.
    """
    is_ascii = F.octet_length(word) == F.length(word)
    by_letter = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(
        F.when(is_ascii, F.lower(word)).otherwise(by_letter), F.lit(END_TOKEN)
    )


def _distinct_term_hashes(terms: DataFrame) -> DataFrame:
    return terms.select(F.xxhash64("term").alias("term_hash")).distinct()


def _filter_by_term_hash(lists: DataFrame, term_hashes: DataFrame) -> DataFrame:
    """A first sieve, on numbers because they join several times faster. Later joins compare the terms."""
    hashed = lists.withColumn("term_hash", F.xxhash64("term"))
    return skew_aware_join(hashed, term_hashes, ["term_hash"], "semi").drop("term_hash")


def _get_document_lengths(index: DataFrame) -> DataFrame:
    ends = index.filter(F.col("term") == END_TOKEN)
    return ends.select(
        "doc_no",
        "doc_id",
        "text_hash",
        F.col("position").cast("bigint").alias("n_words"),
    )


def _build_benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Each item's windows. Equal ones share a ``phrase`` key, so that they are searched once."""
    if size < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        "item_id",
        F.transform(_tokenize(text_or_empty()), _lowercase_ascii).alias("terms"),
    )
    starts = F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("terms") - size, F.lit(0)))
    ).alias("item_start")
    cut = items.filter(F.size("terms") > 0).select("*", starts)
    windows = cut.withColumn("terms", F.slice("terms", F.col("item_start") + 1, size))
    return windows.withColumn("phrase", F.unhex(F.md5(F.array_join("terms", " "))))


def _rank_terms_by_rarity(
    index: DataFrame, windows: DataFrame, staging: StagingArea
) -> DataFrame:
    """One row per word of each phrase, with its ``offset`` and its ``rank`` from 1 by rarity in the corpus."""
    frequencies = staging.lookup(
        index.groupBy("term").agg(F.count("*").alias("frequency"))
    )
    phrases = windows.dropDuplicates(["phrase"])
    words = phrases.select(
        "phrase",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    by_rarity = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    return (
        words.join(frequencies, "term", "left")
        .withColumn("rank", F.row_number().over(by_rarity))
        .drop("frequency")
    )


def _intersect_postings(
    index: DataFrame, windows: DataFrame, slop: int, staging: StagingArea
) -> DataFrame:
    """Intersect posting lists. A candidate is a ``doc_no``, a ``phrase`` and the ``origin`` of its offsets."""
    if slop < 0:
        raise ValueError("slop cannot be negative")
    lists = index.select("term", "doc_no", "position")
    words = staging.table(_rank_terms_by_rarity(index, windows, staging))
    candidate = ["doc_no", "phrase", "origin"]

    def probe(candidates: DataFrame, wanted: DataFrame, among: DataFrame) -> DataFrame:
        """The postings that stand where the candidates expect the ``wanted`` words."""
        place = F.col("origin") + F.col("offset")
        positions = F.explode(F.sequence(place - slop, place + slop)).alias("position")
        expected = skew_aware_join(candidates, wanted, ["phrase"]).select(
            "*", positions
        )
        return expected.join(among, ["doc_no", "position", "term"])

    def lists_of(wanted: DataFrame) -> DataFrame:
        return _filter_by_term_hash(lists, staging.table(_distinct_term_hashes(wanted)))

    rarest, second = (
        words.filter(F.col("rank") == F.least(F.lit(rank), "length")) for rank in (1, 2)
    )
    anchors = skew_aware_join(lists_of(rarest), rarest, ["term"])
    anchored = anchors.withColumn("origin", F.col("position") - F.col("offset")).select(
        *candidate
    )
    likely = staging.table(
        probe(anchored, second, lists_of(second)).select(*candidate).distinct()
    )

    nearby_lists = lists.join(
        staging.lookup(likely.select("doc_no").distinct()), "doc_no", "semi"
    )
    in_place = F.col("position") == F.col("origin") + F.col("offset")
    checked = (
        probe(likely, words, nearby_lists)
        .groupBy(*candidate, "length")
        .agg(
            F.size(F.collect_set("offset")).alias("n_found"),
            (F.count_if(in_place) == F.col("length")).alias("exact"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
    )
    return checked.filter(F.col("n_found") == F.col("length")).select(
        "doc_no",
        "phrase",
        F.when(F.col("exact"), F.col("origin"))
        .otherwise(F.col("first"))
        .alias("start"),
        F.when(F.col("exact"), F.col("origin") + F.col("length"))
        .otherwise(F.col("last") + 1)
        .alias("end"),
        "exact",
    )


def _count_covered_words(found: DataFrame) -> DataFrame:
    """The length of the union of each document's matches."""
    earlier = (
        Window.partitionBy("doc_no")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(earlier)), F.lit(0)
    )
    return (
        found.withColumn("n_new", new_words)
        .groupBy("doc_no")
        .agg(F.sum("n_new").alias("n_hit"))
    )
