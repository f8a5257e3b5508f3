"""Jobs that were copied and slightly edited: for each job, the one whose step commands are most alike.

A job is the set of phrases (three words in a row) in its commands. Two
jobs' least phrases under one hash function agree as often as their sets
overlap, so 64 such functions make a short signature of any job. Sorted by
their signatures, similar jobs come to stand together; 32 sortings, each with
the signature's places in another order, make it nearly certain for some.
Only neighbours are compared, so a large family of copied jobs costs as much
as any other jobs, and phrases that every job has bring nobody together.

Every join names its strategy. Spark judges the phrases and sortings by the
size of the stored steps, which are a hundred times smaller, and would
otherwise send them whole to every machine through the driver.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.operators.joins import KEY, keyed
from jobwatch.operators.ranking import number_rows
from jobwatch.session import cut_lineage

#: Hash functions in a signature, sortings of all jobs, and neighbours that a job meets on each side.
PLACES, SORTINGS, REACH = 64, 32, 2
#: How far a signature's estimate may lie below the similarity asked for: four standard errors at 0.8.
SLACK = 0.2
#: What jobs with the same phrases have in common.
SET = ["size", "check", "check_2"]


def phrases(steps: DataFrame) -> DataFrame:
    """The job key and hash of each different phrase in a job's commands.

    Words are runs of letters, digits and underscores, ignoring case. A
    command of one or two words is one phrase; one without words has none.
    """
    words = F.regexp_extract_all(F.lower("command"), F.lit(r"([\p{L}\p{Nd}_]+)"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - 2, F.lit(1)))
    phrase = F.transform(starts, lambda at: F.xxhash64(F.slice("_words", at, 3)))
    found = keyed(steps).select(KEY, words.alias("_words")).where(f"{KEY} IS NOT NULL AND size(_words) > 0")
    return found.select(KEY, F.explode(F.array_distinct(phrase)).alias("phrase")).distinct()


def _signed(held: DataFrame) -> DataFrame:
    """Per job: the number of its phrases, two checksums that tell their set, and its signature."""
    least = [F.min(F.xxhash64("phrase", F.lit(k))).alias(f"_{k}") for k in range(PLACES)]
    whole = [F.count("*").alias("size"), F.bit_xor("phrase").alias("check"), F.bit_xor(F.xxhash64("phrase")).alias("check_2")]
    signature = F.array(*(F.col(f"_{k}").bitwiseAND(F.lit(127)).cast("tinyint") for k in range(PLACES)))
    return held.groupBy(F.col(KEY).alias("job")).agg(*whole, *least).select("job", *SET, signature.alias("signature"))


def _neighbours(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs (job, twin) with their sizes that stand together in some sorting and look similar enough."""
    orders = [random.Random(k).sample(range(PLACES), PLACES) for k in range(SORTINGS)]
    sorting = F.posexplode(F.array(*(F.array(*map(F.lit, o)) for o in orders))).alias("sorting", "order")
    listed = sets.select("job", "size", "signature", sorting)
    listed = listed.withColumn("order", F.transform("order", lambda place: F.get("signature", place)))
    placed = cut_lineage(number_rows(listed, [F.col("sorting"), F.col("order"), F.col("job")], "place").drop("order"))

    ahead = F.explode(F.sequence(F.col("place") + 1, F.col("place") + REACH)).alias("place")
    one = placed.select("sorting", "job", "size", "signature", ahead)
    other = placed.select("sorting", "place", *(F.col(c).alias(f"twin_{c}") for c in ("job", "size", "signature")))
    agreeing = F.size(F.filter(F.zip_with("signature", "twin_signature", lambda a, b: a == b), lambda same: same))
    possible = F.least("size", "twin_size") >= min_similarity * F.greatest("size", "twin_size")
    met = one.join(other.hint("merge"), ["sorting", "place"]).where(possible & (agreeing >= PLACES * (min_similarity - SLACK)))
    ends = [F.struct("job", "size"), F.struct(F.col("twin_job").alias("job"), F.col("twin_size").alias("size"))]
    return met.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()


def jobs_repeating_work(steps: DataFrame, jobs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Each job that has another at least ``min_similarity`` alike, with the most similar one found.

    The similarity is exact: the phrases that both jobs have, divided by those
    that either has. Jobs with the same phrases always find each other; a few
    in a hundred of the others may get a slightly less similar twin, or none.
    """
    held = cut_lineage(phrases(steps))
    signed = cut_lineage(_signed(held))
    sets = signed.groupBy(*SET).agg(F.min("job").alias("job"), F.max("job").alias("last"), F.min("signature").alias("signature"))
    copied = sets.where("job <> last").withColumnRenamed("job", "first")
    same = signed.join(copied.drop("signature").hint("merge"), SET).selectExpr("job", "if(job = first, last, first) AS twin", "1D AS similarity")

    one, other = held.toDF("one", "phrase"), held.toDF("other", "phrase")
    shared = _neighbours(sets, min_similarity).withColumn("other", F.col("b.job")).join(one.hint("merge"), F.col("a.job") == F.col("one"))
    both = shared.join(other.hint("merge"), ["other", "phrase"]).groupBy("a", "b").agg(F.count("*").alias("both"))
    both = both.selectExpr("a.job AS a", "b.job AS b", "both / (a.size + b.size - both) AS similarity").where(F.col("similarity") >= min_similarity)

    found = same.union(both).union(both.select("b", "a", "similarity"))
    best = found.groupBy("job").agg(F.max(F.struct("similarity", "twin")).alias("best"))
    names = keyed(jobs).groupBy(F.col(KEY).alias("job")).agg(F.min("name").alias("job_name"))
    return best.join(names.hint("merge"), "job", "left").select(F.col("job").alias("job_id"), "job_name", F.col("best.twin").alias("twin_job_id"), "best.similarity")
