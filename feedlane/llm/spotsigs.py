"""Document fingerprints from the content words that follow common words (SpotSigs).

Common words stand everywhere in running text, so the chain of content words
after each of them is a signature that survives edits elsewhere.  A document's
fingerprint is the set of its signatures; likeness is the Jaccard similarity of
two sets.  Similar documents are found without comparing all: sets are
partitioned by length, and only sets of similar length that share one of their
rarest signatures are compared.  All of it is built-in SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from feedlane.session import materialize

# The commonest words of English, German, French, Spanish, Italian, Portuguese and Dutch, and the mark of a text's start.
COMMON = ("^ a an and are as at be been but by can do for from had has have he her his i if in is it its more no not of on or "
          "our she so that the their there they this to was we were what which who will with would you your "
          "aber als am auch auf aus bei bis das dass dem den der des die du ein eine einem einen einer er es für hat ich im "
          "ist mit nach nicht noch nur oder sich sie sind über um und uns vom von vor war wenn werden wie wird wir zu zum zur "
          "au aux avec ce ces cette dans de du elle en est et il ils je la le les leur lui mais ne nous ou où par pas plus "
          "pour qui que sa se ses son sont sur un une vous "
          "al como con del el ella esta este fue hay las lo los más me mi muy o para pero por ser si sin su sus también una y ya "
          "che ci con da dei della di gli ha il nel non per più sono tra uno ao com da das do dos e em foi mas na nas não no nos os "
          "pela pelo são um uma aan bij dat deze een het hij maar met naar niet nog ook op te uit van voor ze zijn").split()
# Signs at or inside words, which are left out; signs that stand alone are words.
SIGNS = (r"(?<![^\p{L}\p{M}\p{N}\s])[^\p{L}\p{M}\p{N}\s]++(?=[\p{L}\p{M}\p{N}])"
         r"|(?<=[\p{L}\p{M}\p{N}])[^\p{L}\p{M}\p{N}\s]++")
# Content words in a signature, and the words after an anchor among which they are looked for.
CHAIN, REACH = 2, 8
# After so many words without a common one, each further word is an anchor.
GAP = 4


def signatures(text: Column) -> Column:
    """The sorted set of 32-bit signatures of a whole text; null is empty.

    A signature is an anchor with the next ``CHAIN`` content words, skipping
    common words between them.  Anchors are the common words, the text's start,
    so that every text has a signature, and the words of stretches without
    common words.  Case, signs at words and the width of white space do not count.
    """
    def common(word: Column) -> Column:
        return word.isin(*sorted({"", *COMMON}))

    def spots(words: Column) -> Column:
        def spot(word: Column, at: Column) -> Column:
            after = F.filter(F.slice(words, at + 2, REACH), lambda w: ~common(w))
            before = F.slice(words, F.greatest(at - GAP + 1, F.lit(1)), F.lit(GAP))
            anchor = common(word) | (at >= GAP) & ~F.exists(before, common)
            return F.when((word != "") & anchor, F.hash(word, F.slice(after, 1, CHAIN)))

        return F.sort_array(F.array_distinct(F.array_compact(F.transform(words, spot))))

    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SIGNS, "")
    words = F.split(F.concat(F.lit("^ "), plain), r"\s+")
    return F.element_at(F.transform(F.array(words), spots), 1)  # splits the text once


def fingerprint(signed: Column) -> Column:
    """A set of signatures as text: eight hex digits for each, in ascending order."""
    return F.array_join(F.transform(signed, lambda s: F.right(F.lpad(F.hex(s), 16, "0"), F.lit(8))), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where their sizes rule out ``at_least``."""
    both = F.size(F.array_intersect(a, b))
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    return F.when(small < at_least * large, 0.0).otherwise(both / (small + large - both))


def classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, signatures`` of every row; documents with the same signatures share a class.

    Null and empty texts form one class; an empty table gives an empty result.
    """
    signed = docs.select("doc_id", signatures(F.col("text")).alias("signatures"))
    return signed.select("doc_id", F.md5(fingerprint(F.col("signatures"))).alias("class_id"), "signatures")


def similar_classes(members: DataFrame, at_least: float = 0.8) -> DataFrame:
    """``class_a, class_b, likeness``: every pair of ``classes`` with a Jaccard similarity of ``at_least`` or more.

    Two such sets share one of their first n - ceil(at_least * n) + 1
    signatures, n being a set's size, in any order that is the same for all.
    Rarest first keeps signatures that stand in many documents out of the join.
    """
    sets = materialize(members.groupBy("class_id").agg(F.any_value("signatures").alias("signatures")))
    spots = sets.select("class_id", F.explode("signatures").alias("spot"))
    spread = spots.groupBy("spot").agg(F.count(F.lit(1)).alias("n"))
    size = F.size("spots")
    first = F.slice("spots", F.lit(1), size - F.ceil(size * at_least - 1e-9).cast("int") + 1)
    # Sets that can be similar lie in the same range of lengths or in neighbouring ones.
    band = F.floor(F.log(size.cast("double")) / -math.log(at_least * 0.999)).alias("band")
    keys = materialize(
        spots.join(spread, "spot").groupBy("class_id").agg(F.sort_array(F.collect_list(F.struct("n", "spot"))).alias("spots"))
        .select("class_id", size.alias("size"), band, F.explode(first).alias("first"))
        .filter("first.n > 1").select("class_id", "size", "band", "first.spot"))
    short = keys.select("spot", "band", F.col("class_id").alias("class_a"), F.col("size").alias("size_a"))
    long = keys.select("spot", F.explode(F.array("band", F.col("band") - 1)).alias("band"),
                       F.col("class_id").alias("class_b"), F.col("size").alias("size_b"))
    ordered = F.struct("size_a", "class_a") < F.struct("size_b", "class_b")
    pairs = short.join(long, ["spot", "band"]).filter(ordered & (F.col("size_a") >= F.col("size_b") * at_least - 1e-9)).select(
        "class_a", "class_b").distinct()
    a, b = (sets.select(F.col("class_id").alias(f"class_{x}"), F.col("signatures").alias(x)) for x in "ab")
    return pairs.join(a, "class_a").join(b, "class_b").select(
        "class_a", "class_b", likeness(F.col("a"), F.col("b"), at_least - 1e-9).alias("likeness")).filter(
        F.col("likeness") >= at_least)
