"""Licence notices in texts, by a trained classifier of paragraphs.

Every paragraph is scored by a logistic regression on word pairs, one class for each family of
licences and one for everything else.  Only pairs that a template holds tell families apart, so
a paragraph is described by these and by how many other words it has.  Few descriptions differ,
so they are counted, and the classifier learns from all paragraphs of a corpus.  A family is
reported only when its chance passes a threshold calibrated on all paragraphs without a notice,
and when the paragraph shares enough word pairs with one of the family's templates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Wordings by which texts and files state their licence.
TEMPLATES = {
    "MIT": (
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files to deal in the software without restriction",
    ),
    "Apache": (
        "licensed under the apache license version 2 0",
        "released under the apache license version 2 0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ),
    "GPL": (
        "this work is licensed under the gnu general public license version 3",
        "licensed under the gnu general public license version 2 or later",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation",
    ),
    "LGPL": (
        "licensed under the gnu lesser general public license version 3",
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
        "public license",
    ),
    "AGPL": ("licensed under the gnu affero general public license version 3",),
    "BSD": (
        "released under the bsd license",
        "licensed under the 3 clause bsd license",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
    ),
    "MPL": (
        "licensed under the mozilla public license version 2 0",
        "this source code form is subject to the terms of the mozilla public license",
    ),
    "CC BY": (
        "licensed under cc by 4 0",
        "this work is licensed under a creative commons attribution 4 0 international license",
    ),
    "CC BY-SA": (
        "licensed under cc by sa 4 0",
        "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    ),
    "CC BY-NC": (
        "licensed under cc by nc 4 0",
        "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    ),
    "All rights reserved": (
        "all rights reserved",
        "all rights are reserved",
        "alle rechte vorbehalten",
        "tous droits réservés",
        "todos los derechos reservados",
        "no part of this publication may be reproduced distributed or transmitted in any form or by any means without the "
        "prior written permission of the publisher",
    ),
}
FAMILIES = tuple(TEMPLATES)
UNKNOWN = len(FAMILIES)

#: Paragraphs that hold any of this do not stand for those without a notice.
STATED = (
    "(?i)licen[cs]e|copyright|creative commons|permission is hereby|redistribut|rights (are )?reserved|rechte vorbehalten"
    "|droits réservés|derechos reservados|prior written permission"
)
#: Steps in which chances are counted for each factor e by which they come nearer to 1.
STEPS = 100
#: Share of paragraphs without a notice that may pass the threshold.
FALSE_ALARMS = 0.0005
#: Least share of a template's or a paragraph's word pairs that must be common to both.
LEAST_OVERLAP = 0.6


@dataclass
class LicenceModel:
    classifier: PipelineModel
    threshold: float


def words(text: Column) -> Column:
    """Lower-case words of letters and digits; none for a null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def pairs(tokens: Column) -> Column:
    """Neighbouring words joined by a blank."""
    return F.zip_with(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))), F.slice(tokens, 2, F.size(tokens)), lambda a, b: F.concat_ws(" ", a, b))


def paragraphs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with a row for each line of its text that holds a word: (..., paragraph, __tokens)."""
    lines = F.split(F.coalesce(text_col, F.lit("")), r"\n")
    found = docs.drop("paragraph", "line").select("*", F.posexplode(lines).alias("paragraph", "line"))
    return found.where(F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn("__tokens", words(F.col("line")))


def _examples() -> list[tuple[int, list[str]]]:
    """Templates whole, without their beginnings or ends, and within other words."""
    rows = []
    for label, family in enumerate(FAMILIES):
        for template in TEMPLATES[family]:
            tokens = template.split()
            for drop in range(max(1, min(4, len(tokens) - 4))):
                rows += [(label, tokens[drop:]), (label, tokens[: len(tokens) - drop]), (label, ["copyright", "2020", *tokens[drop:]])]
    return rows


KNOWN_WORDS = sorted({word for _, tokens in _examples() for word in tokens})
KNOWN_PAIRS = sorted({f"{a} {b}" for _, tokens in _examples() for a, b in zip(tokens, tokens[1:], strict=False)})
#: How many words of a paragraph are in no template, by powers of two.
OTHER_WORDS = [f"others {power}" for power in range(32)]


def _with_grams(rows: DataFrame) -> DataFrame:
    """`rows` with __grams: the templates' word pairs in __tokens, passing over words that no
    template holds, and the number of these by its power of two."""
    known = F.filter("__tokens", lambda word: word.isin(KNOWN_WORDS))
    rows = rows.withColumn("__known", known)
    others = F.floor(F.log2(F.size("__tokens") - F.size("__known") + F.lit(1)))
    held = F.array_distinct(F.filter(pairs(F.col("__known")), lambda pair: pair.isin(KNOWN_PAIRS)))
    grams = F.concat(F.array_sort(held), F.array(F.concat(F.lit("others "), others.cast("string"))))
    return rows.withColumn("__grams", grams).drop("__known")


def train_licences(docs: DataFrame, text_col: str = "text") -> LicenceModel:
    """Fit the classifier on the templates and on all paragraphs of `docs` without a notice, and
    calibrate the threshold on all of these.

    Templates and paragraphs weigh the same, however many paragraphs there are.
    """
    plain = paragraphs(docs.select(text_col), text_col).where(~F.col("line").rlike(STATED))
    plain = _with_grams(plain).groupBy("__grams").agg(F.count("*").alias("n")).persist()
    total = plain.agg(F.sum("n")).first()[0] or 0
    examples = _examples()
    known = _with_grams(docs.sparkSession.createDataFrame(examples, "label int, __tokens array<string>"))
    rows = known.select("label", "__grams", F.lit(1 / len(examples)).alias("weight")).unionByName(
        plain.select(F.lit(UNKNOWN).alias("label"), "__grams", (F.col("n") / F.lit(max(total, 1))).alias("weight"))
    )
    grams = CountVectorizerModel.from_vocabulary(KNOWN_PAIRS + OTHER_WORDS, inputCol="__grams", outputCol="__features", binary=True)
    regression = LogisticRegression(featuresCol="__features", labelCol="label", weightCol="weight", family="multinomial", regParam=0.001,
                                    maxIter=40, probabilityCol="__chances", predictionCol="__family", rawPredictionCol="__raw")
    classifier = PipelineModel([grams, regression.fit(grams.transform(rows))])
    chance = F.array_max(F.slice(vector_to_array("__chances"), 1, UNKNOWN))
    # A double nearest to 1 is 37 factors e away from it, so there are few steps to count.
    step = F.coalesce(F.floor(-F.log(1 - chance) * STEPS), F.lit(37 * STEPS))
    steps = classifier.transform(plain).groupBy(step.alias("step")).agg(F.sum("n").alias("n")).orderBy(F.desc("step")).collect()
    plain.unpersist()
    threshold, passed = 0.3, 0
    for row in steps:
        passed += row["n"]
        if passed > FALSE_ALARMS * total:
            threshold = max(threshold, 1 - math.exp(-(row["step"] + 1) / STEPS))
            break
    return LicenceModel(classifier, threshold)


def _overlap(own: Column) -> Column:
    """The largest share of word pairs that a paragraph has in common with a template of the
    family found, of the smaller of both."""
    templates = F.array(
        *[
            F.array(*[F.array(*[F.lit(f"{a} {b}") for a, b in zip(t.split(), t.split()[1:], strict=False)]) for t in TEMPLATES[family]])
            for family in FAMILIES
        ]
    )
    least = F.lit(3)
    shares = F.transform(
        F.get(templates, F.col("__family").cast("int")),
        lambda t: F.size(F.array_intersect(own, t)) / F.greatest(F.least(F.size(own), F.size(t)), least),
    )
    return F.array_max(shares)


def licence_notices(docs: DataFrame, model: LicenceModel, text_col: str = "text") -> DataFrame:
    """A row for each paragraph of `docs` that states a licence: the other columns of `docs`
    with paragraph (its line, from 0), licence, chance and overlap, in place of any columns of
    those names.  Texts that are null or blank state none; repeated rows are reported again.
    """
    kept = [c for c in docs.columns if c not in {text_col, "paragraph", "line", "licence", "chance", "overlap"}]
    lines = paragraphs(docs.select(*kept, text_col), text_col).drop(text_col, "line")
    scored = model.classifier.transform(_with_grams(lines)).select(*kept, "paragraph", "__tokens", "__family", "__chances")
    # Spark moves filters below the columns they ask for, and computes those again for each; a generator stops that.
    scored = scored.select(*kept, "paragraph", "__tokens", F.inline(F.array(F.struct("__family", "__chances"))))
    chance = F.get(vector_to_array("__chances"), F.col("__family").cast("int"))
    found = scored.where(F.col("__family") < UNKNOWN).withColumn("chance", chance).where(F.col("chance") >= model.threshold)
    found = found.withColumn("overlap", _overlap(pairs(F.col("__tokens")))).where(F.col("overlap") >= LEAST_OVERLAP)
    family = F.get(F.array(*map(F.lit, FAMILIES)), F.col("__family").cast("int"))
    return found.select(*kept, "paragraph", family.alias("licence"), "chance", "overlap")
