"""Set similarity joins on word sets.

Short labels share most of their words, so an inverted index would generate nearly every possible pair.
These joins instead derive a few blocking keys from each set and only compare sets that share a key.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from kinfold.functions.text import hash_text
from kinfold.operators.columns import union_branches
from kinfold.operators.skew import join_skewed, join_small_side, left_join_many
from kinfold.workspace import materialize

# Sets with up to this many shared words are matched by enumerating their subsets; longer sets use MinHash.
MAX_SHORT_SET_SIZE = 8
# For a pair at the threshold: the approximate collision probability per band, and the maximum false negative rate.
BAND_COLLISION, MISS_RATE = 1 / 32, 0.01
# A bucket is expanded into all candidate pairs if its query side or its reference side has at most this many sets.
MAX_SMALL_SIDE_SIZE = 16


def _toggle_word_sql(key: str, word: str) -> str:
    """Build SQL that XORs a word's hash into a set key, adding or removing that word."""
    return f"struct({key}.high ^ xxhash64(1, {word}) AS high, {key}.low ^ xxhash64(2, {word}) AS low)"


def set_key(words_sql: str) -> Column:
    """Compute an order-independent 128-bit hash of an array of distinct words, given as a SQL expression."""
    return expr(
        f"aggregate({words_sql}, struct(0L AS high, 0L AS low), (key, word) -> {_toggle_word_sql('key', 'word')})"
    )


def link_sets_one_word_apart(sets: DataFrame) -> DataFrame:
    """Return edges from each set (`a`) to the non-empty sets that lack exactly one of its words (`b`).

    `sets` must have a `words` column and its `set_key` as `node`. The cost is linear in the number of words.
    """
    tokens = (
        sets.filter("size(words) > 1")
        .selectExpr("node AS a", "explode(words) AS word")
        .distinct()
    )
    edges = tokens.selectExpr("a", f"{_toggle_word_sql('a', 'word')} AS b")
    return edges.join(sets.selectExpr("node AS b"), "b", "left_semi").select("a", "b")


def _with_shared_words(
    queries: DataFrame, references: DataFrame, threshold: float
) -> DataFrame:
    """Return each set's `size` and `shared` words (those that occur in both inputs), rarest first.

    Other words only contribute to a set's size. Dropping them makes sets that differ in a place name equivalent.
    """
    sides = [
        df.select(lit(side).alias("known"), "id", "words")
        for side, df in ((False, queries), (True, references))
    ]
    tokens = union_branches(*sides).selectExpr(
        "known", "id", "size(words) AS size", "explode(words) AS word"
    )
    vocabulary = tokens.groupBy("word").agg(
        count_if("known").alias("uses"), F.count("*").alias("all_uses")
    )
    shared_tokens = join_small_side(
        tokens,
        vocabulary.filter("uses > 0 AND uses < all_uses").drop("all_uses"),
        ["word"],
    )
    rarest_first = expr("sort_array(collect_list(struct(uses, word))).word AS shared")
    sets = shared_tokens.groupBy("known", "id", "size").agg(rarest_first)
    return sets.filter(f"size(shared) / size >= {threshold}")


def _explode_candidate_subsets(
    sets: DataFrame, threshold: float, max_words: int
) -> DataFrame:
    """Return one row per `subset` of the shared words that is large enough to reach the threshold as an overlap."""
    subset_sql = ", ".join(
        f"if(getbit(mask, {i}) = 1, shared[{i}], NULL)" for i in range(max_words)
    )
    return (
        sets.withColumn(
            "mask", expr("explode(sequence(1, shiftleft(1, size(shared)) - 1))")
        )
        .filter(f"bit_count(mask) / size >= {threshold}")
        .selectExpr(
            "id",
            "size",
            "bit_count(mask) AS overlap",
            f"concat_ws(' ', {subset_sql}) AS subset",
        )
    )


def _match_by_subsets(
    queries: DataFrame, references: DataFrame, threshold: float, max_words: int
) -> DataFrame:
    """Match sets on common subsets. Only the smallest reference set per subset is kept, as it scores highest."""
    best_by_subset = (
        _explode_candidate_subsets(references, threshold, max_words)
        .groupBy("subset")
        .agg(expr("min(struct(size, id)) AS best"))
    )
    matched = join_skewed(
        _explode_candidate_subsets(queries, threshold, max_words),
        best_by_subset,
        ["subset"],
    )
    return matched.selectExpr(
        "id", "best.id AS match", "overlap / (size + best.size - overlap) AS similarity"
    )


def _refine_bucket(level: int, num_hashes: int) -> Column:
    """Split `bucket` by rehashing it with `num_hashes` additional MinHash values of the shared words."""
    minhashes = [
        f"array_min(transform(hashes, word -> xxhash64(word, band, {level}, {i})))"
        for i in range(num_hashes)
    ]
    return expr(f"xxhash64(bucket, {', '.join(minhashes)})")


def minhash_candidates(
    queries: DataFrame, references: DataFrame, threshold: float, max_short_size: int = 0
) -> DataFrame:
    """Return candidate (`id`, `match`) pairs from MinHash LSH buckets with a set of over `max_short_size` words.

    A bucket is expanded into all pairs only once one side is small, so the pair count stays linear in the input.
    Until then it is split with more hashes, and at each level its queries are paired with its smallest reference set.
    """
    rows_per_band = max(
        width
        for width in range(1, 9)
        if width == 1 or threshold**width >= BAND_COLLISION
    )
    num_bands = math.ceil(-math.log(MISS_RATE) / threshold**rows_per_band)
    all_sets = union_branches(
        queries.withColumn("known", lit(False)),
        references.withColumn("known", lit(True)),
    )
    entries = all_sets.selectExpr(
        "id", "size", "known", "transform(shared, word -> xxhash64(word)) AS hashes"
    )
    entries = entries.selectExpr(
        "*", f"explode(sequence(1, {num_bands})) AS band", "0L AS bucket"
    )
    pairs = []
    for level in count():
        entries = materialize(
            entries.withColumn(
                "bucket", _refine_bucket(level, rows_per_band if level == 0 else level)
            )
        )
        bucket_stats = entries.groupBy("bucket").agg(
            expr("least(count_if(known), count_if(NOT known)) AS fewer"),
            expr("max(size(hashes)) AS longest"),
            expr("min(if(known, struct(size, id), NULL)).id AS smallest"),
        )
        bucket_stats = materialize(
            bucket_stats.filter(f"fewer > 0 AND longest > {max_short_size}")
        )
        bucketed = join_skewed(entries, bucket_stats, ["bucket"])
        within_limit = bucketed.filter(f"fewer <= {MAX_SMALL_SIDE_SIZE}")
        oversized = bucketed.filter(f"fewer > {MAX_SMALL_SIDE_SIZE}")
        candidates = within_limit.filter("known").selectExpr("bucket", "id AS match")
        pairs.append(
            left_join_many(
                within_limit.filter("NOT known").select("bucket", "id"),
                candidates,
                ["bucket"],
            )
        )
        if bucket_stats.filter(f"fewer > {MAX_SMALL_SIDE_SIZE}").isEmpty():
            return union_branches(*pairs).select("id", "match").distinct()
        pairs.append(
            oversized.filter("NOT known").selectExpr("id", "smallest AS match")
        )
        entries = oversized.select(*entries.columns)


def _match_by_minhash(
    queries: DataFrame, references: DataFrame, threshold: float, max_short_size: int
) -> DataFrame:
    """Compute exact Jaccard similarity for MinHash candidates among long sets and sets large enough to match one."""
    queries, references = (
        side.filter(f"size(shared) > {threshold * max_short_size}")
        for side in (queries, references)
    )
    match_lookup = references.selectExpr(
        "id AS match", "size AS match_size", "shared AS match_shared"
    )
    pairs = materialize(
        minhash_candidates(queries, references, threshold, max_short_size)
    )
    pairs = join_skewed(
        join_skewed(pairs, queries, ["id"]), match_lookup, ["match"], like=pairs
    )
    pairs = pairs.withColumn(
        "overlap", expr("size(array_intersect(shared, match_shared))")
    )
    return pairs.selectExpr(
        "id", "match", "overlap / (size + match_size - overlap) AS similarity"
    )


def find_most_similar(
    queries: DataFrame,
    references: DataFrame,
    threshold: float,
    max_short_size: int = MAX_SHORT_SET_SIZE,
) -> DataFrame:
    """Find the reference set (`match`) with the highest Jaccard `similarity` >= `threshold` for each query `id`.

    Both inputs must have a unique `id` and an array of distinct `words`. The best match is guaranteed when neither
    set has more than `max_short_size` words that occur in the other input, and is otherwise found with high
    probability. Similarity scores are always exact.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sets = materialize(_with_shared_words(queries, references, threshold))
    query_sets = sets.filter("NOT known").withColumn(
        "profile", hash_text(expr("concat_ws(' ', string(size), shared)"))
    )
    profiles = query_sets.selectExpr("profile AS id", "size", "shared").distinct()
    smallest_references = (
        sets.filter("known")
        .groupBy("shared")
        .agg(expr("min(struct(size, id)) AS best"))
    )
    reference_sets = smallest_references.select("best.*", "shared")

    is_short = f"size(shared) <= {max_short_size}"
    candidates = _match_by_subsets(
        profiles.filter(is_short),
        reference_sets.filter(is_short),
        threshold,
        max_short_size,
    )
    if not sets.filter(f"NOT {is_short}").isEmpty():
        candidates = candidates.unionByName(
            _match_by_minhash(profiles, reference_sets, threshold, max_short_size)
        )
    best_matches = candidates.filter(f"similarity >= {threshold}").groupBy(
        col("id").alias("profile")
    )
    best_matches = best_matches.agg(
        expr("max(struct(similarity, match)) AS best")
    ).select("profile", "best.*")
    return join_skewed(
        query_sets.select("id", "profile"), best_matches, ["profile"]
    ).select("id", "match", "similarity")
