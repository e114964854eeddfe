"""Licence statements found by a trained passage classifier and confirmed by templates.

A multinomial logistic regression over single words and word pairs, made sparse
by its L1 penalty, names the licence family that a passage declares, or
``unknown``.  A prediction counts when its probability is high enough and the
passage holds most of one of that family's templates.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.common import documents, text_of

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.8
# Lines longer than a passage are read in passages that overlap by half.
PASSAGE_WORDS = 40

# What each licence is called. Versions don't tell families apart and are left out.
NAMES = {
    "agpl": ("GNU Affero General Public License", "AGPL", "Affero General Public License"),
    "apache": ("Apache License", "Apache Software License", "Apache Public License", "ASL license"),
    "artistic": ("Artistic License", "Perl Artistic License"),
    "boost": ("Boost Software License", "BSL license"),
    "bsd": ("BSD License", "BSD Clause License", "New BSD License", "BSD style license", "Simplified BSD License"),
    "creative_commons": ("CC BY", "CC BY SA", "CC BY NC", "CC BY ND", "CC BY NC SA", "CC BY NC ND", "CC0",
                         "Creative Commons", "Creative Commons Attribution License",
                         "Creative Commons Attribution ShareAlike International License"),
    "eclipse": ("Eclipse Public License", "EPL"),
    "gpl": ("GNU General Public License", "GPL", "GNU GPL", "General Public License"),
    "isc": ("ISC License",),
    "lgpl": ("GNU Lesser General Public License", "LGPL", "GNU LGPL", "GNU Library General Public License"),
    "mit": ("MIT License", "MIT X11 License", "Expat License"),
    "mozilla": ("Mozilla Public License", "MPL"),
    "unlicense": ("Unlicense",),
}
# What stands for each family in a machine-readable tag.
TAGS = {
    "agpl": "AGPL only", "apache": "Apache", "artistic": "Artistic", "boost": "BSL", "bsd": "BSD Clause",
    "creative_commons": "CC BY", "eclipse": "EPL", "gpl": "GPL or later", "isc": "ISC", "lgpl": "LGPL only",
    "mit": "MIT", "mozilla": "MPL", "unlicense": "Unlicense",
}
TAG = "SPDX-License-Identifier: "
# Wording that declares a licence by itself.
STATEMENTS = {
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose",),
    "mit": ("Permission is hereby granted, free of charge, to any person obtaining a copy", "License: MIT"),
    "proprietary": ("All rights reserved", "Alle Rechte vorbehalten", "Tous droits réservés",
                    "Todos los derechos reservados", "may not be reproduced without written permission"),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
}
FAMILIES = (UNKNOWN, *sorted({*NAMES, *STATEMENTS}))

# How licences are declared; {} is the name.
DECLARATIONS = (
    "Licensed under the {}", "Licensed under {}", "Released under the {}", "Released under {}",
    "Distributed under the {}", "Distributed under {}", "Published under the {}", "Available under the {}",
    "This work is licensed under a {}", "This project is released under the terms of the {}",
    "This file is subject to the terms of the {}", "You can redistribute it under the terms of the {}",
    "The code is covered by the {}", "License: {}", "Lizenziert unter der {}", "Veröffentlicht unter der {}",
    "Dieses Programm steht unter der {}", "Publié sous {}", "Distribué sous la {}", "Sous {}",
    "Publicado bajo la {}", "Distribuido bajo {}", "Rilasciato sotto {}",
)
# What may stand around a declaration.
SURROUNDINGS = (
    "{}", "The tool reads tables and writes a report, and it is {}", "{}; you may not use this file except in "
    "compliance with it, and a copy comes with the source", "Copyright the authors. {} See the file for details.",
    "We wrote this in the summer for our students. {}",
)
# Sentences that name a licence and declare none; {} is the name.
MENTIONS = (
    "{}", "The {}", "The {} is known to the public.", "Companies like the {} and use it.", "A page about the {}",
    "He compared the {} with others.", "The {} was written many years ago.", "Lawyers argued about the {} in court.",
    "A talk on the history of the {} was held in the city.", "Many people have heard of the {} by now.",
    "Students read the {} at school.", "Die {} ist ein langer Text.", "She explained what the {} means.",
)
# What else is licensed, released or distributed under something.
OTHER_OBJECTS = (
    "title Orion", "name of the singer", "Orion License", "Orion Public License", "supervision of the ministry",
    "table", "contract of the station", "direction of the foundation", "great pressure", "Bedingung mit Gewinn",
    "rules of the road", "general public", "new law", "number seven", "city license of the driver",
)
# Sentences that use the same words for other things.
NO_LICENSE = (
    "He lost his driving license on the way to the city.",
    "The general public was free to use the work.",
    "The ministry revoked the license of the television station.",
    "All tables were reserved for the evening.",
    "Human rights groups asked for the release of the prisoners.",
    "The software version was released under great pressure.",
    "Permission to land was granted after an hour, free of charge.",
    "A license fee is due every year.",
    "The apache helicopter landed near the village.",
    "Students of the institute work under the terms of the school.",
    "The foundation published its report on source water.",
    "Er ging mit ihr unter der Brücke hindurch.",
    "Sie fuhr mit Lizenz und ohne Licht.",
    "An eclipse of the sun was seen by the public.",
    "The professor at MIT won a boost for the study.",
    "Creative people met in the commons by the river.",
    "An artistic work by a new author is available.",
    "All rights of the members are listed in the law.",
)
OTHER_WORDS_FOR_LICENSE = "licence|licences|licenses|lizenz|licencia|licença|licenza|licentie|лицензия|лицензии|лицензией"


def _terms(text: Column) -> Column:
    """Lower-case words without numbers and versions, with one word for a licence in any language."""
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    words = F.regexp_replace(words, r"(?<=gpl)v?\d+|(?<!\S)v?\d+(?!\S)", "")
    words = F.regexp_replace(words, rf"(?<!\S)(?:{OTHER_WORDS_FOR_LICENSE})(?!\S)", "license")
    return F.array_remove(F.split(words, " "), "")


def _features(terms: Column) -> Column:
    """The words and the pairs of neighbours."""
    return F.array_distinct(F.concat(terms, F.filter(F.transform(
        terms, lambda word, i: F.concat(word, F.lit(" "), F.get(terms, i + 1))), lambda pair: pair.isNotNull())))


def _texts(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def examples(spark: SparkSession) -> DataFrame:
    """Labelled passages: ``family`` and ``paragraph``.

    Each way to declare a licence is combined with each name, inside other text
    in turn.  Mentions, other objects and ordinary sentences are unknown.
    """
    def labelled(rows: list[tuple[str, str]]) -> DataFrame:
        return spark.range(0, 1, 1, 1).select(F.inline(F.array(*[
            F.struct(F.lit(family).alias("family"), F.lit(text).alias("text")) for family, text in rows])))

    def filled(rows: DataFrame, patterns: tuple[str, ...]) -> DataFrame:
        return rows.select("family", F.explode(_texts(patterns)).alias("pattern"), "text").select(
            "family", F.replace("pattern", F.lit("{}"), F.col("text")).alias("text"))

    named = labelled([(family, name) for family, names in NAMES.items() for name in names])
    declared = filled(named, DECLARATIONS).unionByName(labelled([(f, TAG + tag) for f, tag in TAGS.items()]))
    turn = F.pmod(F.xxhash64("text"), F.lit(len(SURROUNDINGS))).cast("int")
    inside = declared.select("family", F.replace(
        F.get(_texts(SURROUNDINGS), turn), F.lit("{}"), F.col("text")).alias("text"))
    stated = filled(labelled([(f, s) for f, texts in STATEMENTS.items() for s in texts]), SURROUNDINGS)
    others = filled(labelled([(UNKNOWN, o) for o in OTHER_OBJECTS]), DECLARATIONS)
    mentioned = filled(named.withColumn("family", F.lit(UNKNOWN)), MENTIONS)
    plain = labelled([(UNKNOWN, text) for text in (*NO_LICENSE, *SURROUNDINGS)])
    rows = declared
    for part in (inside, stated, others, mentioned, plain):
        rows = rows.unionByName(part)
    return rows.coalesce(1).distinct().withColumnRenamed("text", "paragraph")


def held_out(labelled: DataFrame) -> Column:
    """A quarter of the longer examples, which the model doesn't learn from."""
    return (F.pmod(F.xxhash64("paragraph", F.lit("held out")), F.lit(4)) == 0) & (
        F.size(F.split("paragraph", " ")) > 6)


@dataclass
class Classifier:
    """``keys``: a passage without any of these words is unknown by the model's own weights."""

    model: PipelineModel
    keys: list[str]
    min_probability: float = 0.0

    def predict(self, passages: DataFrame) -> DataFrame:
        """Adds ``family`` and ``probability`` to rows with ``terms``."""
        rows = self.model.transform(passages.withColumn("ngrams", _features(F.col("terms"))))
        return rows.withColumn("family", F.get(_texts(FAMILIES), F.col("prediction").cast("int"))).withColumn(
            "probability", F.array_max(vector_to_array("probability"))).drop(
            "ngrams", "features", "rawPrediction", "prediction")


def _keys(vocabulary: list[str], weights: np.ndarray, intercepts: np.ndarray) -> list[str]:
    """Words without which no licence can win, whatever else a passage holds.

    The words that speak most for a licence are taken until all others together
    can't outweigh the unknown class.
    """
    speaks = np.maximum(weights - weights[0], 0)[1:]
    ahead = (intercepts - intercepts[0])[1:]
    words = np.array([term.split(" ") * (1 if " " in term else 2) for term in vocabulary])
    open_terms, keys = np.ones(len(vocabulary), bool), []
    strength = {word: speaks[:, i].max() for i, word in enumerate(vocabulary) if " " not in word}
    for word in sorted(strength, key=strength.__getitem__, reverse=True):
        if (ahead + speaks[:, open_terms].sum(axis=1) < 0).all():
            break
        keys.append(word)
        open_terms &= (words != word).all(axis=1)
    return keys


def train(labelled: DataFrame) -> Classifier:
    """Fits the classifier and sets the probability from which on a family is believed.

    That is the surest wrong family of any example that was held out and declares
    no licence, but at least one half.
    """
    label = F.array_position(_texts(FAMILIES), F.col("family")) - 1
    rows = labelled.withColumn("terms", _terms(F.col("paragraph"))).withColumn(
        "held_out", held_out(labelled)).coalesce(1)
    # Families with few examples weigh more, or their words would get no weight at all.
    n_alike = F.count("*").over(Window.partitionBy("family"))
    fit_rows = rows.filter(~F.col("held_out")).select(
        _features(F.col("terms")).alias("ngrams"), label.cast("double").alias("label"),
        (1 / F.sqrt(n_alike)).alias("weight")).coalesce(1)
    words = CountVectorizer(inputCol="ngrams", outputCol="features", binary=True).fit(fit_rows)
    regression = LogisticRegression(
        family="multinomial", regParam=0.0005, elasticNetParam=1.0, maxIter=60, standardization=False,
        weightCol="weight").fit(words.transform(fit_rows))
    classifier = Classifier(PipelineModel([words, regression]), _keys(
        words.vocabulary, regression.coefficientMatrix.toArray(), regression.interceptVector.toArray()))
    wrong = classifier.predict(rows.filter("held_out").withColumnRenamed("family", "truth")).filter(
        (F.col("truth") == UNKNOWN) & (F.col("family") != UNKNOWN)).agg(F.max("probability")).first()[0]
    classifier.min_probability = max(0.5, wrong or 0.0)
    return classifier


def _template_words() -> str:
    """A pattern that every text similar enough to some template matches.

    A missing word takes a pair with it, so a passage can lack only few words of a
    template.  One more than that, its longest, are in the pattern.
    """
    found = {*OTHER_WORDS_FOR_LICENSE.split("|")}
    for text in (*(t for texts in (*NAMES.values(), *STATEMENTS.values()) for t in texts), TAG):
        words = sorted(dict.fromkeys(re.findall(r"[^\W\d_]+", text.lower())), key=len, reverse=True)
        found.update(words[:int((1 - MIN_SIMILARITY) * len(words)) + 1])
    return "|".join(sorted(found))


def _similarity(ngrams: Column) -> Column:
    """The greatest share of one of the predicted family's templates that the passage holds."""
    by_family = []
    for family in FAMILIES[1:]:
        templates = [*NAMES.get(family, ()), *STATEMENTS.get(family, ())]
        if family in TAGS:
            templates.append(TAG + TAGS[family])
        shares = [F.size(F.array_intersect(ngrams, known)) / F.size(known)
                  for known in (_features(_terms(F.lit(text))) for text in templates)]
        by_family.append(F.when(F.col("family") == family, F.greatest(F.lit(0.0), *shares)))
    return F.coalesce(*by_family, F.lit(0.0))


def scan(docs: DataFrame) -> DataFrame:
    """Licence statements: ``doc_id``, ``line`` (from 0), ``paragraph``, ``family``, ``probability``, ``similarity``.

    ``paragraph`` is the line, or the passage of a longer line that holds the
    statement best.  A line has one row for each family declared in it.  Null
    and empty texts have none, and repeated rows are reported each.
    """
    classifier = train(examples(docs.sparkSession))
    has_key = F.arrays_overlap("terms", _texts(classifier.keys))
    # Only confirmed passages are returned, so lines that no template can confirm need no prediction.
    lines = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", F.posexplode(
        F.split(text_of(), "\n")).alias("line", "paragraph")).filter(F.lower("paragraph").rlike(_template_words()))
    words, half = F.split("paragraph", r"\s+"), PASSAGE_WORDS // 2
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - half), F.lit(half))
    passages = F.when(F.size(words) <= PASSAGE_WORDS, F.array("paragraph")).otherwise(
        F.transform(starts, lambda start: F.array_join(F.slice(words, start, PASSAGE_WORDS), " ")))
    cut = lines.select("row_id", "doc_id", "line", F.explode(passages).alias("paragraph")).withColumn(
        "terms", _terms(F.col("paragraph"))).filter(has_key)
    believed = classifier.predict(cut).filter(
        (F.col("family") != UNKNOWN) & (F.col("probability") >= classifier.min_probability))
    confirmed = believed.withColumn("similarity", _similarity(_features(F.col("terms")))).filter(
        F.col("similarity") >= MIN_SIMILARITY)
    best = F.max(F.struct("similarity", "probability", "paragraph")).alias("best")
    return confirmed.groupBy("row_id", "doc_id", "line", "family").agg(best).select(
        "doc_id", "line", "best.paragraph", "family", "best.probability", "best.similarity")


def license_paragraphs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence statement in the documents, with its family."""
    return scan(documents(spark, source_dir))
