"""Licence scan: stretches of documents against licence texts and notices by Dice coefficient over word bigrams.

The texts lie in ``licence_texts``, a file for each licence, and are compared by paragraph. A stretch may begin
and end at any word, so it makes no difference where lines are wrapped.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from defectlens.llm.common import documents, stored

#: Usual short notices of common licences, a sentence each.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("proprietary", "All rights reserved."),
]

#: Shorter paragraphs of licence texts are headings and the like, which also stand elsewhere.
PARAGRAPH_WORDS = 12
#: A sentence ends with its line, or with a full stop, ! or ? before white space.
SENTENCE_END = r"\n|(?<=[.!?])\s+"


def licence_paragraphs() -> list[tuple[str, str]]:
    """(licence, paragraph) of the full texts, which come with the package, also from a zip file."""
    files = {f.name: f.read_text("utf-8") for f in resources.files("defectlens.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")}
    if not files:
        raise FileNotFoundError("the package lacks its licence texts")
    every = [(name.removesuffix(".txt"), p) for name in sorted(files) for p in re.split(r"\n\s*\n", files[name])]
    return [(name, p) for name, p in every if len(re.findall(r"[^\W_]+", p)) >= PARAGRAPH_WORDS]


def words_of(text):
    """Words of a text column in lower case, where only letters and digits make words."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")


def bigrams(text):
    """Distinct pairs of neighbouring words of a text column."""
    words = words_of(text)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.array_compact(pairs))


def signal_words(known: list[list[str]], most_missed: float) -> list[str]:
    """Words of which every stretch that is near enough to a notice has at least one: in each notice, more than the
    share ``most_missed`` of its pairs has such a word. Long words come first, as they are rare elsewhere, and of
    these the ones that many notices have; of short ones, those that few have."""
    chosen: set[str] = set()
    common = Counter(w for pairs in known for p in pairs for w in p.split())
    for pairs in sorted(known, key=len):
        left = [p.split() for p in pairs if chosen.isdisjoint(p.split())]
        while len(pairs) - len(left) <= most_missed * len(pairs):
            word = max({w for p in left for w in p}, key=lambda w: (min(len(w), 6), common[w] if len(w) > 5 else -common[w], w))
            chosen.add(word)
            left = [p for p in left if word not in p]
    return sorted(chosen)


def licence_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """doc_id, sentence_no (from 0), licence, dice and sentence for each stretch of ``docs`` (doc_id, text) that is a notice.

    A stretch is a notice if its Dice coefficient with one of ``notices`` (licence, text) is at least ``least``;
    pairs that are not in the notice count each time. Where stretches overlap, the one that shares most pairs
    stays, then the one with the highest coefficient. Licences with the same notice are named together.
    ``sentence_no`` is the sentence in which the stretch begins, ``sentence`` all that it touches. Null texts have none.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(notices or NOTICES + licence_paragraphs(), "licence string, notice string").select("licence", F.array_sort(bigrams("notice")).alias("pairs"))
    known = known.where(F.size("pairs") > 0).groupBy("pairs").agg(F.array_join(F.array_sort(F.collect_set("licence")), ", ").alias("licence")).collect()
    # A Dice coefficient of d needs sizes within a factor of d / (2 - d), and as large a share of the notice's pairs.
    low, high = least / (2 - least), (2 - least) / least
    signals = signal_words([r.pairs for r in known], 1 - low)
    # Short words stand inside many others and must be whole. The text is put into lower case once, not for each word.
    long, short = [w for w in signals if len(w) > 5], [w for w in signals if len(w) <= 5]
    long = [w for w in long if not any(v != w and v in w for v in long)]
    whole = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(short or [r'(?!)'])})(?![\p{{L}}\p{{N}}])"
    signalled = F.exists(F.array(F.lower("text")), lambda t: reduce(lambda a, b: a | b, [*(F.contains(t, F.lit(w)) for w in long), F.rlike(t, F.lit(whole))]))
    held = stored(docs.select("doc_id", "text").where(signalled).select(F.monotonically_increasing_id().alias("row"), "doc_id", F.split("text", SENTENCE_END).alias("sentences")))

    words = F.flatten(F.transform("sentences", lambda s, i: F.transform(words_of(s), lambda w: F.struct(i.alias("sentence"), w.alias("word")))))
    pairs = held.select("row", words.alias("words")).where(F.size("words") > 1)
    pairs = pairs.select("row", F.posexplode(F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words")), lambda a, b: F.struct(
        F.concat(a["word"], F.lit(" "), b["word"]).alias("pair"), a["sentence"].alias("first"), b["sentence"].alias("last")))).alias("at", "p")).select("row", "at", "p.*")
    table = spark.createDataFrame([(i, r.licence, len(r.pairs), p) for i, r in enumerate(known) for p in r.pairs], "notice int, licence string, size int, pair string")
    one = Window.partitionBy("row", "notice")
    hits = pairs.join(F.broadcast(table), "pair").withColumn("hits", F.count(F.lit(1)).over(one)).where(F.col("hits") >= low * F.col("size"))
    hits = hits.withColumn("before", F.lag("at", 1, -1).over(Window.partitionBy("row", "notice", "pair").orderBy("at")))
    # A text that repeats a few pairs of a notice doesn't hold it.
    hits = hits.withColumn("different", F.count_if(F.col("before") < 0).over(one)).where(F.col("different") >= low * F.col("size"))
    # Of each shared pair, those that follow within the longest stretch that can be near enough.
    ahead = F.expr(f"collect_list(struct(at, last, before)) over (partition by row, notice order by at / size range between current row and {high}D following)")
    starts = hits.withColumn("ahead", ahead).where(F.size("ahead") >= low * F.col("size"))

    def extended(a, x):
        shared, repeated = a["shared"] + (x["before"] < F.col("at")).cast("int"), a["repeated"] + (x["before"] >= F.col("at")).cast("int")
        dice = 2 * shared / (x["at"] - F.col("at") + 1 - repeated + F.col("size"))
        best = F.greatest(a["best"], F.struct(dice.alias("dice"), shared.alias("shared"), x["at"].alias("end"), x["last"].alias("last")))
        return F.struct(shared.alias("shared"), repeated.alias("repeated"), best.alias("best"))

    none = F.struct(F.lit(0.0).alias("dice"), F.lit(0).alias("shared"), F.lit(0).alias("end"), F.lit(0).alias("last"))
    best = F.aggregate("ahead", F.struct(F.lit(0).alias("shared"), F.lit(0).alias("repeated"), none.alias("best")), extended, lambda a: a["best"])
    near = starts.select("row", "at", "first", "licence", best.alias("best")).where(F.col("best.dice") >= least)
    near = near.select("row", "at", "best.end", F.struct((-F.col("best.shared")).alias("shared"), (-F.col("best.dice")).alias("dice"), "licence", "at").alias("rank"), "first", "best.last")
    kept = settled_overlaps(stored(near)).groupBy("row").agg(F.collect_list(F.struct("first", "last", "rank")).alias("kept"))
    # The sentences are taken out before the rows multiply, so a long text isn't copied for each of its notices.
    notice = F.transform("kept", lambda n: F.struct(
        n["first"].alias("sentence_no"), n["rank"]["licence"].alias("licence"), (-n["rank"]["dice"]).alias("dice"),
        F.array_join(F.transform(F.sequence(n["first"], n["last"]), lambda i: F.get("sentences", i)), " ").alias("sentence")))
    return kept.join(held, "row").select("doc_id", F.inline(notice))


def settled_overlaps(near: DataFrame) -> DataFrame:
    """The stretches of ``near`` (row, at, end, rank and others) that stay where some overlap: those of the least rank.

    Each pass goes through a text once and keeps the best stretch of each chain of neighbours that overlap. What
    overlaps none of these goes into the next pass.
    """
    done, columns = None, near.columns
    stretch = F.struct("at", "rank", *(c for c in columns if c not in ("row", "at", "rank")))

    def step(state, x):
        last = state["last"]
        clear = last.isNull() | (last["end"] + 1 < x["at"])
        before = F.when(clear & last.isNotNull(), F.concat(state["before"], F.array(last))).otherwise(state["before"])
        return F.struct(before.alias("before"), F.when(clear | (x["rank"] < last["rank"]), x).otherwise(last).alias("last"))

    while not near.isEmpty():
        texts = near.groupBy("row").agg(F.array_sort(F.collect_list(stretch)).alias("all"))
        none = F.struct(F.slice("all", 1, 0).alias("before"), F.get("all", F.lit(-1)).alias("last"))
        best = stored(texts.select("row", F.inline(F.aggregate("all", none, step, lambda s: F.concat(s["before"], F.array(s["last"]))))))
        done = best if done is None else done.unionByName(best)
        # The kept ones don't overlap, so the nearest on either side tell.
        both = near.withColumn("_kept", F.lit(False)).unionByName(best.withColumn("_kept", F.lit(True)))
        text, so_far = Window.partitionBy("row"), (Window.unboundedPreceding, 0)
        before = F.max(F.when(F.col("_kept"), F.col("end"))).over(text.orderBy("at").rangeBetween(*so_far))
        after = F.min(F.when(F.col("_kept"), F.col("at"))).over(text.orderBy(F.desc("at")).rangeBetween(*so_far))
        both = both.withColumn("_before", before).withColumn("_after", after).where("not _kept and coalesce(_before + 1 < at, true) and coalesce(end + 1 < _after, true)")
        near = stored(both.select(*columns))
    return near if done is None else done.select(*columns)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(documents(spark, tables_dir))
