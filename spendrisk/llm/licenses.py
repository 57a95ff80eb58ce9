"""Identify licence notices in text with DataFrame functions and Spark ML.

A text is read paragraph by paragraph, with comment marks and single line breaks
folded away, so that a wrapped notice is whole. A logistic regression over sparse
word n-grams tells notices from other passages that speak of licences and ranks the
licence families; the family named is the most probable one with a template that
shares enough of its words with the passage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.session import stash

UNKNOWN = "unknown"
#: Usual notices of each licence family, sentence by sentence; short ones stand for the many ways to begin them.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "under the MIT License",
        "Use of this source code is governed by an MIT-style license",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "under the Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "under the GNU General Public License v3.0",
        "under the GPLv3 license",
        "SPDX-License-Identifier: GPL-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        "redistribute it and/or modify it under the terms of the GNU General Public License version 3 as published by the Free Software Foundation",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "under the GNU General Public License v2.0",
        "under the GPLv2 license",
        "SPDX-License-Identifier: GPL-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
        "redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License.",
        "under the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL",
        "redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
        "redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "under the GNU Affero General Public License v3.0",
        "SPDX-License-Identifier: AGPL-3.0",
        "redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ],
    "BSD": [
        "Released under the BSD License.",
        "under the BSD License",
        "under the BSD 3-Clause License",
        "under the BSD 2-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "under the Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": ["To the extent possible under law, the author has waived all copyright (CC0 1.0).", "This work is dedicated to the public domain."],
    "proprietary": ["All rights reserved.", "Copyright. Unauthorized copying is prohibited."],
}
#: Every template holds one of these; a paragraph without any can't be confirmed and is not classified.
CUES = r"(?i)licen[sc]|copyright|permission|redistribut|rights[^\p{L}\p{N}]+reserved|public[^\p{L}\p{N}]+domain"
#: Between paragraphs: lines without a letter or digit, such as empty ones and bare comment marks.
GAP = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
#: A single line break with the comment mark after it.
BREAK = r"\n[^\p{L}\p{N}\n]*(?:(?i:dnl|rem)\s)?"
SENTENCE_END = r"(?<=[.!?])\s[^\p{L}\p{N}]*+(?=\p{Lu})"
AROUND = 20  # words classified on either side of one that speaks of licences
CUE_WORDS = r"licen[sc]|copyright|permission|redistribut|reserved|domain"
#: Words that part families with like notices: a passage holds all of its template's, and no further qualifier.
TELLING = r"\A(?:\p{N}+|v\p{N}+|mit|apache|a?l?gpl\w*|bsd|mozilla|mpl)\z"
QUALIFIERS = ["lesser", "affero", "noncommercial", "nc", "sharealike", "sa", "noderivatives", "nd"]


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def templates(spark: SparkSession) -> DataFrame:
    """family and the words of each template."""
    return spark.createDataFrame([(f, t) for f, ts in TEMPLATES.items() for t in ts], "family string, notice string").select("family", words(F.col("notice")).alias("words"))


def training_rows(docs: DataFrame, variants: int = 24, documents: int = 500) -> DataFrame:
    """Labelled word lists: varied templates, and ordinary paragraphs as ``unknown``.

    A variant leaves out some words of its template and may stand after words of an
    ordinary paragraph. Those come from about ``documents`` texts, picked by a hash of
    their ids.
    """
    every = max(1, docs.count() // documents)
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    pieces = picked.select("doc_id", F.explode(F.split("text", "\n")).alias("piece")).where(~F.col("piece").rlike(CUES) & (F.length("piece") > 0))
    plain = pieces.select(words(F.col("piece")).alias("words"))
    plain = plain.withColumn("place", F.pmod(F.xxhash64("words"), F.lit(variants)).cast("int"))
    notices = templates(docs.sparkSession).withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(variants - 1))))
    kept = F.filter("words", lambda w, k: (F.col("place") == 0) | (F.pmod(F.xxhash64(w, k, "place"), F.lit(12)) > 0))
    around = plain.groupBy("place").agg(F.min("words").alias("around"))
    varied = notices.withColumn("words", kept).join(around, "place", "left")
    lead = F.when(F.col("place") % 3 == 1, F.slice("around", 1, 6)).when(F.col("place") % 3 == 2, F.slice("around", 1, AROUND)).otherwise(F.expr("cast(array() as array<string>)"))
    varied = varied.select("family", F.concat(F.coalesce(lead, F.expr("cast(array() as array<string>)")), "words").alias("words"))
    # Notices that only speak of licences, and none of the families.
    others = ["This text has a licence of its own.", "See the license file.", "Ask for permission first.", "The copyright page is missing.", "A driving licence is needed here."]
    unlike = docs.sparkSession.createDataFrame([(t,) for t in others * 8], "notice string").select(words(F.col("notice")).alias("words"))
    return varied.unionByName(plain.select(F.lit(UNKNOWN).alias("family"), "words")).unionByName(unlike.select(F.lit(UNKNOWN).alias("family"), "words"))


@dataclass
class LicenseModel:
    """A fitted classifier, its classes in order, and the least probability that names a family."""

    pipeline: PipelineModel
    families: list[str]
    least: float

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add chances (of each class), family and probability (of being a notice) to rows with ``words``."""
        scored = self.pipeline.transform(rows).withColumn("chances", vector_to_array("_chances"))
        scored = scored.withColumn("probability", 1 - F.col("chances")[0])
        known = F.slice("chances", 2, len(self.families))
        named = F.element_at(F.array(*map(F.lit, self.families[1:])), F.array_position(known, F.array_max(known)).cast("int"))
        family = F.when(F.col("probability") >= self.least, named).otherwise(UNKNOWN)
        return scored.withColumn("family", family).drop("_pairs", "_one", "_two", "_chances", "_raw", "_class", "_features")


def fit_model(labelled: DataFrame, wrong: float = 0.01) -> LicenseModel:
    """Fit on four fifths of the rows; the rest sets the least probability of a family.

    It is the smallest at which at most the share ``wrong`` of the held-out
    ``unknown`` rows would be given a family, and one half at least.
    """
    families = [UNKNOWN, *TEMPLATES]
    label = (F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1).cast("double")
    held_out = F.pmod(F.xxhash64("words", "family"), F.lit(5)) == 0
    rows = stash(labelled.select("words", "family", label.alias("label"), held_out.alias("held_out")), "license-samples")
    stages = [
        NGram(n=2, inputCol="words", outputCol="_pairs"),
        HashingTF(numFeatures=1 << 11, binary=True, inputCol="words", outputCol="_one"),
        HashingTF(numFeatures=1 << 11, binary=True, inputCol="_pairs", outputCol="_two"),
        VectorAssembler(inputCols=["_one", "_two"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_chances", rawPredictionCol="_raw", predictionCol="_class", family="multinomial", regParam=0.001, maxIter=20),
    ]
    model = LicenseModel(Pipeline(stages=stages).fit(rows.where("not held_out")), families, 0.0)
    held = model.classify(rows.where("held_out").drop("family").withColumn("truth", F.col("label")))
    level = held.where("truth = 0").agg(F.percentile_approx(F.when(F.col("family") == UNKNOWN, 0.0).otherwise(F.col("probability")), 1 - wrong, 10_000)).first()[0]
    model.least = max(0.5, min((level or 0.0) + 1e-6, 0.95))
    return model


def notices(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (from 0), words and passage of every sentence and every line that speaks of licences.

    Sentences make wrapped notices whole; lines part notices that no full stop
    divides. Each word that speaks of licences comes with the words around it, and with
    as many more in ``passage`` as the longest template has.
    """
    paragraphs = docs.where(F.col("text").rlike(CUES)).select("doc_id", F.posexplode(F.split("text", GAP)).alias("paragraph", "piece")).where(F.col("piece").rlike(CUES))
    both = F.array_distinct(F.concat(F.split("piece", "\n"), F.split(F.regexp_replace("piece", BREAK, " "), SENTENCE_END)))
    pieces = paragraphs.select("doc_id", "paragraph", F.explode(both).alias("piece")).where(F.col("piece").rlike(CUES)).withColumn("words", words(F.col("piece")))
    places = F.filter(F.sequence(F.lit(1), F.size("words")), lambda k: F.get("words", k - 1).rlike(CUE_WORDS))
    longest = max(len(notice.split()) for family in TEMPLATES.values() for notice in family)

    def around(reach: int) -> Column:
        start = F.greatest(F.col("at") - reach, F.lit(1))
        return F.slice("words", start, F.col("at") + reach + 1 - start)

    return pieces.select("doc_id", "paragraph", "words", F.explode(places).alias("at")).select(
        "doc_id", "paragraph", around(AROUND).alias("words"), around(max(AROUND, longest)).alias("passage")
    )


def find_licenses(docs: DataFrame, model: LicenseModel, least_shared: float = 0.8) -> DataFrame:
    """One row per row of ``notices``: doc_id, paragraph (from 0), family, probability, shared.

    ``shared`` is the share of the word pairs of the family's closest template that the
    passage holds, ``least_shared`` or more; without one the family is ``unknown`` and
    ``shared`` is 0. Texts without a notice, null and empty ones too, give no rows.
    """
    pairs = lambda w: F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - 1, F.lit(1))), lambda k: F.array_join(F.slice(w, k, 2), " ")))
    qualifiers = lambda w: F.array_sort(F.array_intersect(w, F.array(*map(F.lit, QUALIFIERS))))
    place = F.array_position(F.array(*map(F.lit, model.families)), F.col("family")).cast("int")
    template = F.struct("family", place.alias("place"), pairs(F.col("words")).alias("pairs"), F.filter("words", lambda w: w.rlike(TELLING)).alias("telling"), qualifiers(F.col("words")).alias("qualifiers"), (F.size("words") > AROUND).alias("long"))
    known = templates(docs.sparkSession).agg(F.collect_list(template).alias("_templates"))
    passages = model.classify(notices(docs)).withColumnsRenamed({"family": "_family"}).withColumns({"_pairs": pairs(F.col("words")), "_more": pairs(F.col("passage")), "_qualifiers": qualifiers(F.col("words"))})
    fits = lambda t: (F.size(F.array_except(t["telling"], "words")) == 0) & (t["qualifiers"] == F.col("_qualifiers"))
    held = lambda t: F.array_intersect(t["pairs"], F.when(t["long"], F.col("_more")).otherwise(F.col("_pairs")))
    compared = F.transform(
        F.filter("_templates", fits),
        lambda t: F.struct(F.get("chances", t["place"] - 1).alias("chance"), (F.size(held(t)) / F.size(t["pairs"])).alias("shared"), t["family"].alias("family")),
    )
    best = F.array_max(F.filter(compared, lambda t: t["shared"] >= least_shared))
    found = passages.crossJoin(F.broadcast(known)).withColumn("_best", F.when(F.col("_family") != UNKNOWN, best))
    return found.select("doc_id", "paragraph", F.coalesce("_best.family", F.lit(UNKNOWN)).alias("family"), "probability", F.coalesce("_best.shared", F.lit(0.0)).alias("shared"))


def document_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """One row per document: doc_id, licenses (families found, sorted) and notices (paragraphs that speak of licences).

    Ids may be null or repeated; each row has the licences of its own text.
    """
    # Nulls inside a struct equal each other, so rows without an id find their text again.
    row = F.struct("doc_id", F.md5("text").alias("text"))
    found = find_licenses(docs.select(row.alias("doc_id"), "text"), model).groupBy(F.col("doc_id").alias("row")).agg(
        F.array_sort(F.collect_set(F.when(F.col("family") != UNKNOWN, F.col("family")))).alias("licenses"), F.size(F.collect_set("paragraph")).cast("long").alias("notices")
    )
    return docs.select("doc_id", row.alias("row")).join(found, "row", "left").select(
        "doc_id", F.coalesce("licenses", F.expr("cast(array() as array<string>)")).alias("licenses"), F.coalesce("notices", F.lit(0)).alias("notices")
    )
