"""Removal of repeated and nearly repeated lines across a corpus.

Lines are compared after lower-casing and dropping punctuation.  Each distinct
line draws 24 of its words by MinHash, long words more often than short ones,
so that common short words bring few lines together.  Lines that draw the same
three words for one of 8 buckets meet there.  Four bits of 16 drawn words
make up a signature.  One long word in common can make two such signatures
alike, so a second one holds 16 words drawn whatever their length.  Only lines
with enough equal fields in both are compared by edit similarity.  The first
line of each group of similar lines stays.

A pair is missed if it shares no bucket.  That is rare where the edits change
whole words, and more frequent where they are spread over most words of a line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.staging import discard, staged
from strata.operators.relational import join_checked

BANDS, ROWS = 8, 3  # buckets a line, and drawn words that two lines must share to meet in one
DRAWS = BANDS * ROWS  # drawn words
FIELDS = 16  # draws that go into each signature
# equal fields of each signature from which on texts are compared; lines at a similarity of 0.8 have 11 or more on average
ALIKE = {"signature": 6, "even_signature": 5}
NEAR = [((2 * i + 1) << 63) // DRAWS - (1 << 63) for i in range(DRAWS)]  # evenly spread over all hashes
LEADER_ROUNDS = 3
PLACE = ["doc_id", "version", "line_no"]  # where a line stands; the version tells rows with one id but different texts apart


def normalised(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " "))


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, version, line_no, key, norm) of every line that has a letter or digit; ``key`` identifies the normalised line."""
    # hashed before the lines are spread out, or every line would hash the whole text again
    hashed = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    lines = hashed.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.select(*PLACE, normalised(F.col("line")).alias("norm")).where("norm != ''").select(*PLACE, F.xxhash64("norm").alias("key"), "norm")


def fingerprints(lines: DataFrame, min_words: int) -> DataFrame:
    """(key, n_chars, signature, even_signature, b0, b1, ...) of every distinct line of at least ``min_words`` words.

    The b columns are its buckets.  Copies of a line draw the same words, so
    they are merged where they are read, and one short row a line is shuffled.
    """
    words = (lines.select("key", F.length("norm").alias("n_chars"), F.split("norm", " ").alias("words")).where(F.size("words") >= min_words)
             .select("key", "n_chars", F.explode("words").alias("word"))
             .select("key", "n_chars", F.xxhash64("word").alias("h"), F.length("word").alias("size"))
             .withColumn("weight", 0.5 / (F.col("size") * F.col("size"))))
    # which hash is nearest to a fixed number is as random as the hashes are; 31 bits are enough to tell the words of two lines apart
    near = lambda i: F.shiftrightunsigned(F.col("h").bitwiseXOR(F.lit(NEAR[i])), 32)
    draws = [F.min((near(i) * F.col("weight")).cast("int")).alias(f"m{i}") for i in range(DRAWS)]
    even = [F.min(F.shiftrightunsigned(near(i), 1).cast("int")).alias(f"e{i}") for i in range(FIELDS)]
    drawn = words.groupBy("key").agg(F.min("n_chars").alias("n_chars"), *draws, *even)
    packed = lambda name: reduce(Column.bitwiseOR, [F.shiftleft(F.xxhash64(f"{name}{i}").bitwiseAND(F.lit(15)), 4 * i) for i in range(FIELDS)])
    buckets = [F.xxhash64(F.lit(b), *(f"m{b * ROWS + i}" for i in range(ROWS))).alias(f"b{b}") for b in range(BANDS)]
    return drawn.select("key", "n_chars", packed("m").alias("signature"), packed("e").alias("even_signature"), *buckets)


def alike(min_similarity: float) -> Column:
    """Whether a line and an ``other`` one have lengths and signatures that leave them a chance to be similar."""
    # a difference in length is a lower bound of the edits
    fits = F.abs(F.col("n_chars") - F.col("other_n_chars")) <= (1 - min_similarity) * F.greatest("n_chars", "other_n_chars") + 1e-9
    for name, least in ALIKE.items():
        bits = F.col(name).bitwiseXOR(F.col(f"other_{name}"))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        different = F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x1111111111111111)))
        fits &= FIELDS - different >= least
    return fits


def same_document(one: DataFrame, other: DataFrame) -> Column:
    return one["doc_id"].eqNullSafe(other["doc_id"]) & one["version"].eqNullSafe(other["version"])


def line_texts(pairs: DataFrame, firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """(key, norm) of the lines in ``pairs``, read from the documents where they come first."""
    keys = pairs.select("key").unionByName(pairs.select(F.col("other").alias("key"))).distinct()
    places = staged(keys.join(firsts, "key").select("key", *PLACE), "wanted-lines")
    known = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    found = join_checked(known, places, same_document(known, places), "inner", places.count())
    texts = staged(found.select("key", normalised(F.get(F.split("text", "\n"), "line_no")).alias("norm")).dropDuplicates(["key"]), "line-texts")
    discard(places)
    return texts


def confirmed(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs (key, other) whose edit similarity reaches the threshold."""
    # pairs take little space but much time, so they are dealt to many tasks
    spark = pairs.sparkSession
    pairs = pairs.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), "key", "other")
    pairs = pairs.join(texts, "key").join(texts.select(F.col("key").alias("other"), F.col("norm").alias("other_norm")), "other")
    longest = F.greatest(F.length("norm"), F.length("other_norm"))
    allowed = F.floor((1 - min_similarity) * longest + 1e-9).cast("int")
    # replacing words place by place, and adding what one line has more, is one way to edit: where that is cheap enough, no
    # distance is computed; an added word brings a space with it
    cost = lambda x, y: F.greatest(F.length(x), F.length(y)) + (x.isNull() | y.isNull()).cast("int")
    replaced = F.aggregate(F.zip_with(F.split("norm", " "), F.split("other_norm", " "), lambda x, y: F.when(x == y, 0).otherwise(cost(x, y))),
                           F.lit(0), lambda total, n: total + n)
    within = (replaced <= F.col("allowed")) | F.expr("levenshtein(norm, other_norm, allowed) >= 0")
    return pairs.withColumn("allowed", allowed).where(within).select("key", "other")


def similar_keys(signed: DataFrame, firsts: DataFrame, docs: DataFrame, min_similarity: float) -> DataFrame:
    """Confirmed links (key, other) that connect all similar lines of each bucket.

    The signatures in a bucket are first held against that of its smallest
    key, those that are not alike against the smallest of them, and so on for
    a few rounds; so near copies of one line cost a comparison each.  Once the
    texts have confirmed these pairs, the signatures of all pairs in a bucket
    that are not yet in one group are compared, so no similar pair is left out.
    """
    kept = ["n_chars", *ALIKE]
    rows = signed.select("key", F.explode(F.array(*(f"b{b}" for b in range(BANDS)))).alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("key").alias("leader"), F.max("key").alias("last")).where("leader != last").drop("last")
    rows = staged(rows.join(shared, "bucket").join(signed.select("key", *kept), "key"), "line-buckets")
    pairs, left, used = None, rows.drop("leader"), []
    for _ in range(LEADER_ROUNDS):
        leaders = left.groupBy("bucket").agg(F.min("key").alias("other"), *(F.min_by(c, "key").alias(f"other_{c}") for c in kept))
        held = staged(left.join(leaders, "bucket").where("key != other").withColumn("alike", alike(min_similarity)), "held-lines")
        found = held.where("alike").select("key", "other")
        pairs, left = found if pairs is None else pairs.unionByName(found), held.where("not alike").select("bucket", "key", *kept)
        used.append(held)
    pairs = staged(pairs.distinct(), "line-pairs")
    texts = line_texts(pairs, firsts, docs)
    links = staged(confirmed(pairs, texts, min_similarity), "line-links")
    discard(texts, *used)
    groups = staged(connected_components(links, "key", "other"), "line-groups")
    part = lambda key, name: groups.select(F.col("node").alias(key), F.col("component").alias(name))
    grouped = staged(rows.join(part("key", "part"), "key", "left").join(part("leader", "leader_part"), "leader", "left")
                     .select("bucket", "key", *kept, F.coalesce("part", "key").alias("part"), F.coalesce("leader_part", "leader").alias("leader_part")),
                     "grouped-lines")
    # every pair between two groups has a line outside the leader's group
    outside = grouped.where("part != leader_part").select("bucket", F.col("key").alias("other"), *(F.col(c).alias(f"other_{c}") for c in (*kept, "part")))
    apart = grouped.join(outside, (grouped["bucket"] == outside["bucket"]) & (F.col("part") != F.col("other_part")) & alike(min_similarity))
    apart = apart.select(F.greatest("key", "other").alias("key"), F.least("key", "other").alias("other")).distinct()
    apart = staged(apart.join(pairs, ["key", "other"], "left_anti"), "line-pairs")
    texts = line_texts(apart, firsts, docs)
    links = staged(links.unionByName(confirmed(apart, texts, min_similarity)), "similar-lines")
    discard(rows, pairs, groups, grouped, apart, texts)
    return links


def repeated_lines(docs: DataFrame, min_similarity: float = 0.8, min_words: int = 5) -> DataFrame:
    """(doc_id, version, dropped): the 0-based numbers of the lines to remove from each document.

    The first line of a group, by document id and line number, stays.  Lines
    of fewer than ``min_words`` words are only matched if equal after
    normalising; lines without letters and digits are never removed.
    """
    place = F.struct("doc_id", "line_no", "version")
    lines = staged(lines_of(docs).drop("norm"), "lines")
    firsts = staged(lines.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("copies")).select("key", "first.*", "copies"), "distinct-lines")
    signed = staged(fingerprints(lines_of(docs), min_words), "line-signatures")
    links = similar_keys(signed, firsts, docs, min_similarity)
    discard(signed)
    groups = connected_components(links, "key", "other")
    grouped = firsts.join(groups.withColumnRenamed("node", "key"), "key")
    kept = grouped.groupBy("component").agg(F.min(place).alias("keep"))
    near = grouped.join(kept, "component").select("key", "keep")
    again = firsts.where("copies > 1").join(near, "key", "left_anti").select("key", place.alias("keep"))
    extra = lines.join(near.unionByName(again), "key").where(~place.eqNullSafe(F.col("keep")))
    dropped = staged(extra.groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("dropped")), "dropped-lines")
    discard(lines, firsts, links)
    return dropped


def dedupe_lines(docs: DataFrame, min_similarity: float = 0.8, min_words: int = 5) -> DataFrame:
    """(doc, text, n_lines, n_dropped): every document without its repeated lines.

    ``doc`` holds all columns of the document as they were, whatever their
    names, and ``text`` the lines that stay, in order.  A null text stays null
    with no lines, an empty text stays empty; an empty table gives an empty
    result.  Rows that are equal in id and text count as one document and all
    keep the same lines; rows with one id but different texts, and rows
    without an id, are documents of their own.
    """
    dropped = repeated_lines(docs, min_similarity, min_words)
    each = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.xxhash64("text").alias("version"), "text")
    joined = each.join(dropped, same_document(each, dropped), "left").select("doc", "text", "dropped")
    lines = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    text = F.get(F.transform(F.array(lines), lambda x: F.array_join(F.transform(stay, lambda i: F.get(x, i)), "\n")), F.lit(0))
    return joined.select("doc", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(text).alias("text"),
                         F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
                         F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).alias("n_dropped"))
