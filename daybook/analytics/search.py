"""Search keyword and catalog coverage analytics. `searches` is a DataFrame of search events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import alias_columns
from daybook.functions.text import normal_keyword, words_of
from daybook.functions.times import week_of
from daybook.operators.cleaning import deduplicate_by_id
from daybook.operators.joins import join, lookup, anti_join
from daybook.operators.ordered import top_per_group
from daybook.storage import materialize

# Maximum number of segments per word when generating spelling correction candidates.
_SEGMENTS = 16
# Maximum word counts for indexing a name by word triples and pairs (at most 300 entries per name).
_WORDS_FOR_TRIPLES, _WORDS_FOR_PAIRS = 12, 24


def top_keywords(searches: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's most searched keywords with their search counts for the previous week."""
    weekly_counts = searches.groupBy(
        *alias_columns(
            week_start=week_of("local_day"), keyword=normal_keyword("argument")
        )
    ).agg(
        F.count("*").alias("searches"), F.count_distinct("user_id").alias("searchers")
    )
    keyword_window = Window.partitionBy("keyword").orderBy(F.unix_date("week_start"))
    previous_searches = F.zeroifnull(
        F.sum("searches").over(keyword_window.rangeBetween(-7, -7))
    )
    weekly_counts = weekly_counts.withColumn("previous_searches", previous_searches)
    ranked_keywords = top_per_group(
        weekly_counts, ["week_start"], [F.desc("searches"), "keyword"], top_n
    )
    return ranked_keywords.select(
        "week_start", "place", "keyword", "searches", "searchers", "previous_searches"
    )


def catalog_coverage(searches: DataFrame, products: DataFrame) -> DataFrame:
    """For each keyword, count the total and in-stock products whose name contains all its words.

    Keywords are compared only with candidates from `find_candidate_names`, so common words do not
    cause a join explosion. Texts with the same word set are compared once and shuffled as a digest.
    """
    keywords = searches.groupBy(*alias_columns(keyword=normal_keyword("argument"))).agg(
        F.count("*").alias("searches")
    )
    keywords = materialize(_with_word_set(keywords, "keyword", digest="wanted"))
    product_names = materialize(
        _with_word_set(
            deduplicate_by_id(products, "name", "stock"), "name", digest="offered"
        )
        .groupBy("offered", "words")
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.col("stock") > 0).alias("in_stock"),
        )
    )
    word = F.explode("words").alias("word")
    inverted_index = product_names.select("offered", word)
    query_terms = keywords.select(
        "wanted", F.array_size("words").alias("needed"), word
    ).distinct()

    terms_with_counts = lookup(
        query_terms, inverted_index.groupBy("word").count(), "word"
    )
    candidates = join(
        find_candidate_names(terms_with_counts, product_names), query_terms, "wanted"
    )
    matches = (
        join(candidates, inverted_index, ["offered", "word"], "left_semi")
        .groupBy(candidates.drop("word").columns)
        .count()
        .filter(F.col("count") == F.col("needed"))
        .groupBy("wanted")
        .agg(
            *alias_columns(
                matching_products=F.sum("products"), in_stock_products=F.sum("in_stock")
            )
        )
    )
    return lookup(keywords, matches, "wanted").drop("wanted", "words").fillna(0)


def find_candidate_names(query_terms: DataFrame, product_names: DataFrame) -> DataFrame:
    """Pair each keyword (`wanted`) with the names containing its rarest words, up to three.

    `query_terms` has one row per keyword and `word`, with the word's catalog frequency in `count`.
    `product_names` has an array of distinct `words`. Longer names would generate too many triples,
    so they are matched on only the rarest one or two words. There are no false negatives: every
    name containing all of a keyword's words is returned.
    """
    rarest_terms = top_per_group(query_terms, ["wanted"], ["count", "word"], 3)
    query_signatures = (
        rarest_terms.withColumn("depth", F.explode(F.sequence("place", F.lit(3))))
        .groupBy("wanted", "depth")
        .agg(F.bit_xor(F.xxhash64("word")).alias("signature"))
    )
    word_count = F.size("words")
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    depth = (
        F.when(word_count <= _WORDS_FOR_TRIPLES, 3)
        .when(word_count <= _WORDS_FOR_PAIRS, 2)
        .otherwise(1)
    )
    subsets = F.when(depth == 1, hashes).otherwise(_subset_hashes(hashes, depth))
    name_signatures = product_names.withColumns(
        {"depth": depth, "signature": F.explode(F.array_distinct(subsets))}
    )
    return join(
        name_signatures.drop("words"), query_signatures, ["depth", "signature"]
    ).drop("depth", "signature")


def _subset_hashes(hashes: Column, max_size: Column) -> Column:
    """Return the XOR of each non-empty subset of `hashes` with at most `max_size` elements."""

    def make_subset(size: Column, combined_hash: Column) -> Column:
        return F.struct(*alias_columns(size=size, hash=combined_hash))

    def extend_subsets(subsets: Column, next_hash: Column) -> Column:
        extendable = F.filter(subsets, lambda x: x["size"] < max_size)
        extended = F.transform(
            extendable,
            lambda x: make_subset(x["size"] + 1, x["hash"].bitwiseXOR(next_hash)),
        )
        return F.concat(subsets, extended, F.array(make_subset(F.lit(1), next_hash)))

    initial_subsets = F.array().cast("array<struct<size: int, hash: long>>")
    return F.aggregate(hashes, initial_subsets, extend_subsets)["hash"]


def _with_word_set(df: DataFrame, text_column: str, digest: str) -> DataFrame:
    tokenized = df.withColumn("words", F.sort_array(words_of(text_column)))
    return tokenized.withColumn(
        digest, F.unhex(F.sha2(F.array_join("words", " "), 224))
    )


def suggest_spelling_corrections(
    searches: DataFrame, products: DataFrame, min_length: int = 4
) -> DataFrame:
    """Suggest a catalog word at edit distance 1 for each searched word found in no product name.

    The candidate appearing in the most product names is chosen, with ties broken by sort order.
    A single edit affects one segment of the searched word and leaves the prefix and suffix around
    it unchanged, so only words sharing that prefix and suffix are compared.
    """
    vocabulary = materialize(
        deduplicate_by_id(products, "name")
        .select(F.explode(words_of("name")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("products"))
    )
    query_terms = (
        searches.select(F.explode(words_of("argument")).alias("word"))
        .filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("searches"))
    )
    unmatched_terms = materialize(anti_join(query_terms, vocabulary, "word"))

    length = F.length("word")
    query_signatures = unmatched_terms.select(
        "word", F.explode(_segment_deletion_hashes(length)).alias("mask")
    )
    catalog_signatures = vocabulary.withColumn(
        "typed", F.explode(F.sequence(length - 1, length + 1))
    )
    catalog_signatures = catalog_signatures.filter(F.col("typed") >= min_length).select(
        *alias_columns(suggestion="word"),
        "products",
        F.explode(_segment_deletion_hashes(F.col("typed"))).alias("mask")
    )
    suggestions = (
        join(query_signatures, catalog_signatures, "mask")
        .filter(F.levenshtein("word", "suggestion", 1) == 1)
        .groupBy("word")
        .agg(
            F.min_by("suggestion", F.struct(-F.col("products"), "suggestion")).alias(
                "suggestion"
            ),
            F.max("products").alias("suggestion_products"),
        )
    )
    return lookup(unmatched_terms, suggestions, "word")


def _segment_deletion_hashes(term_length: Column) -> Column:
    """Hash `word` with each segment removed in turn, using segment boundaries for `term_length`."""
    num_segments = F.least(term_length, F.lit(_SEGMENTS))

    def hash_without_segment(segment: Column) -> Column:
        start = (term_length * segment / num_segments).cast("int")
        end = (term_length * (segment + 1) / num_segments).cast("int")
        prefix = F.left("word", start)
        suffix = F.right("word", term_length - end)
        return F.xxhash64(term_length, segment, prefix, suffix)

    return F.transform(F.sequence(F.lit(0), num_segments - 1), hash_without_segment)
