"""Finding benchmark passages in a corpus through a positional inverted index.

The index is a table of postings: which document has which term at which word.
A passage is looked up from its rarest terms: their postings, moved back by the
term's place in the passage, give possible starts; the next rarest term must
stand at its own place from there, and at last all others must. Only the
benchmark's own terms are indexed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.common import ascii_lower, small_side, stored, without_ids
from tablecraft.tables import load

WINDOW_WORDS = 10
# Letters, digits and everything beyond ASCII; capitals are lowered word by word.
END = ""
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def lowered(word: Column) -> Column:
    """The word with A-Z lowered; most words have none, which is cheap to see."""
    return F.when(F.lower(word) == word, word).otherwise(ascii_lower(word))


def passages(benchmark: DataFrame, window: int) -> DataFrame:
    """One row per item and window: ``item_id`` and the ``terms`` in order.

    An item of fewer words than ``window``, but not none, is one passage.
    """
    words = F.transform(words_of(F.col("text")), lowered)
    last = F.greatest(F.size("words") - window, F.lit(0))
    return (benchmark.select("item_id", words.alias("words")).where("size(words) > 0")
            .select("item_id", F.explode(F.transform(
                F.sequence(F.lit(0), last),
                lambda i: F.slice("words", i + 1, F.lit(window)))).alias("terms")))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (``term_id``, ``doc_id``, ``pos``) of the given terms in all texts.

    Behind each text's last word stands the term ``END``, so its place is the
    text's number of words.
    """
    words = F.concat(F.coalesce(words_of(F.col("text")), F.array().cast("array<string>")),
                     F.array(F.lit(END)))
    found = (docs.select("doc_id", F.posexplode(words).alias("pos", "word"))
             .select("doc_id", "pos", lowered(F.col("word")).alias("term")))
    return stored(found.join(terms, "term").select("term_id", "doc_id", "pos"), "postings")


def find_passages(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Where each phrase occurs: ``phrase``, ``doc_id``, ``start`` and ``length``.

    ``phrases`` has ``phrase`` (a name) and ``term_ids``. With ``slop`` each term may
    stand up to so many words from its place behind the rarest term (a proximity
    match); 0 asks for the exact phrase.
    """
    counts = index.groupBy("term_id").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("phrase").orderBy("n", "place")
    # A phrase with a term that the corpus lacks drops out of the join of counts.
    terms = stored(phrases.select("phrase", F.size("term_ids").alias("length"),
                                  F.posexplode("term_ids").alias("place", "term_id"))
                   .join(counts, "term_id").withColumn("rank", F.row_number().over(rarest))
                   .withColumn("known", F.count("*").over(Window.partitionBy("phrase")))
                   .where("known = length").drop("n", "known"), "terms")
    term_rows = terms.count()

    def ranked(condition: str) -> DataFrame:
        return small_side(terms.where(condition), term_rows)

    starts = (index.join(ranked("rank = 1"), "term_id")
              .select("phrase", "length", "doc_id", (F.col("pos") - F.col("place")).alias("start"))
              .where("start >= 0" if not slop else "true"))

    def standing(starts: DataFrame, postings: DataFrame, ranks: str, needed: Column) -> DataFrame:
        """The starts for which all terms of these ranks stand at their places."""
        sought = (starts.join(ranked(ranks).drop("length"), "phrase")
                  .select("phrase", "length", "doc_id", "start", "term_id", "place",
                          F.explode(F.sequence(F.col("start") + F.col("place") - slop,
                                               F.col("start") + F.col("place") + slop)).alias("pos")))
        met = sought.join(postings, ["doc_id", "pos", "term_id"])
        return (met.groupBy("phrase", "length", "doc_id", "start")
                .agg(F.countDistinct("place").alias("met")).where(F.col("met") >= needed)
                .drop("met"))

    second = index.join(ranked("rank = 2").select("term_id").distinct(), "term_id", "left_semi")
    starts = stored(standing(starts.where("length > 1"), second, "rank = 2", F.lit(1))
                    .union(starts.where("length = 1").distinct()), "starts")
    hit_docs = stored(starts.where("length > 2").select("doc_id").distinct(), "hits")
    rest = index.join(small_side(hit_docs, hit_docs.count()), "doc_id", "left_semi")
    whole = standing(starts.where("length > 2"), rest, "rank > 2", F.col("length") - 2)
    return whole.union(starts.where("length <= 2"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame,
                   window: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Hit words and items of the documents that hold a benchmark passage.

    Returns (``doc_id``, ``n_hit``), (``doc_id``, ``item_id``) and, for every row of
    ``docs``, (``doc_id``, ``n_words``). A NULL or blank
    text or item has no words and is never hit. Rows that repeat a ``doc_id`` are
    read as one document whose words stand at several places at once.
    """
    found = stored(passages(benchmark, window), "passages")
    end = docs.sparkSession.createDataFrame([(END,)], "term STRING")
    terms = stored(found.select(F.explode("terms").alias("term")).union(end).distinct()
                   .withColumn("term_id", F.xxhash64("term")), "vocabulary")
    phrase = F.sha2(F.concat_ws(" ", "terms"), 256).alias("phrase")
    phrases = found.select(phrase, F.transform("terms", lambda t: F.xxhash64(t))
                           .alias("term_ids")).dropDuplicates(["phrase"])
    index = build_index(docs, terms)
    hits = stored(find_passages(index, phrases), "matches")
    n_words = (index.where(F.col("term_id") == F.xxhash64(F.lit(END)))
               .select("doc_id", F.col("pos").cast("bigint").alias("n_words")))
    n_hit = (hits.select("doc_id", F.explode(F.sequence(
        "start", F.col("start") + F.col("length") - 1)).alias("pos")).distinct()
        .groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    items = hits.join(found.select(phrase, "item_id"), "phrase").select("doc_id", "item_id")
    return n_hit, items.distinct(), n_words


def contamination_report(docs: DataFrame, benchmark: DataFrame,
                         window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its words, how many are hit, and by which items."""
    n_hit, items, words = benchmark_hits(docs, benchmark, window)
    named = items.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.array_join(F.array_sort(F.collect_list(F.col("item_id").cast("string"))), ",").alias("ids"))
    zero = F.lit(0).cast("bigint")
    return (words.join(n_hit.join(named, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", zero).alias("n_hit"),
                    F.coalesce("n_items", zero).alias("n_items"),
                    F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame,
                      window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    n_hit, _, _ = benchmark_hits(docs, benchmark, window)
    return without_ids(docs, n_hit)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    return contamination_report(load(spark, data_dir, "documents"),
                                load(spark, data_dir, "benchmark"))
