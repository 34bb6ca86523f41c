"""Licence scans: which paragraphs state a licence, and of which family.

A logistic regression over word n-grams, trained on known notices and on other
text about licences, judges each line, and each run of wrapped lines, as a
paragraph.  Its probability of a known licence must exceed what it shows for text
that names none.  Then the templates decide: a family is confirmed if a template
shares most of its words with the paragraph, and if the words that tell this family
and version from its relatives are there.  Of several confirmed families the
likeliest counts.  Everything runs as DataFrame and MLlib work inside Spark's JVM.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.components import saved

#: The names of GNU licences and of Creative Commons terms, for the table below.
_GNU = "GNU {} General Public License"
_CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"


def _gnu(name: str, short: str, version: str) -> tuple[str, ...]:
    """Notices of a GNU licence; the long one is the header that its files carry."""
    return (
        f"This work is licensed under the {name}, version {version}",
        f"{name} version {version}",
        f"Released under {short}v{version}",
        f"SPDX-License-Identifier: {short}-{version}-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the"
        f" {name} as published by the Free Software Foundation, either version {version} of the License",
    )


def _cc(short: str, long: str) -> tuple[str, ...]:
    return (f"Licensed under {short} 4.0", _CC.format(long), f"SPDX-License-Identifier: {short.replace(' ', '-')}-4.0")


#: Sentences by which licences are commonly named or granted.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy"
        " of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    "ISC": (
        "Released under the ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "GPL-2.0": _gnu(_GNU.format("").replace("  ", " "), "GPL", "2"),
    "GPL-3.0": _gnu(_GNU.format("").replace("  ", " "), "GPL", "3"),
    "LGPL-2.1": _gnu(_GNU.format("Lesser"), "LGPL", "2.1"),
    "LGPL-3.0": _gnu(_GNU.format("Lesser"), "LGPL", "3"),
    "AGPL-3.0": _gnu(_GNU.format("Affero"), "AGPL", "3"),
    "BSD": (
        "Distributed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "BSD-2-Clause": (
        "Distributed under the BSD 2-Clause License",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "CC-BY": _cc("CC BY", ""),
    "CC-BY-SA": _cc("CC BY-SA", "-ShareAlike"),
    "CC-BY-ND": _cc("CC BY-ND", "-NoDerivatives"),
    "CC-BY-NC": _cc("CC BY-NC", "-NonCommercial"),
    "CC-BY-NC-SA": _cc("CC BY-NC-SA", "-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND": _cc("CC BY-NC-ND", "-NonCommercial-NoDerivatives"),
}

_PLAIN_GNU = r"^(?!.* (?:lesser|library|affero|lgpl|lgplv\d|agpl|agplv\d) )"
_CC_TERMS = {"nc": "nc|noncommercial", "sa": "sa|sharealike", "nd": "nd|noderivatives|noderivs"}


def _cc_variant(*terms: str) -> str:
    """Creative Commons terms that must be there, and the others, which must not."""
    tests = (f"(?{'=' if x in terms else '!'}.* (?:{words}) )" for x, words in _CC_TERMS.items())
    return "^" + "".join(tests) + ".* (?:cc|creative commons) "


#: What tells a family from its relatives, in lower-case words with one blank around each.
VARIANTS = {
    "Apache-2.0": " apache .*2 ",
    "MIT": " (?:mit licen[sc]e|under (?:the )?mit|identifier mit|hereby granted free of charge) ",
    "ISC": " (?:isc|with or without fee) ",
    "GPL-2.0": _PLAIN_GNU + ".* (?:gplv2|(?:general public|gpl) .*2) ",
    "GPL-3.0": _PLAIN_GNU + ".* (?:gplv3|(?:general public|gpl) .*3) ",
    "LGPL-2.1": " (?:lgplv2 1|(?:lesser|lgpl) .*2 1) ",
    "LGPL-3.0": " (?:lgplv3|(?:lesser|lgpl) .*3) ",
    "AGPL-3.0": " (?:agplv3|(?:affero|agpl) .*3) ",
    "BSD": "^(?!.* bsd 2 clause ).* (?:bsd|redistribution and use) ",
    "BSD-2-Clause": " bsd 2 clause ",
    "MPL-2.0": " (?:mozilla|mpl) .*2 ",
    "CC-BY": _cc_variant(),
    "CC-BY-SA": _cc_variant("sa"),
    "CC-BY-ND": _cc_variant("nd"),
    "CC-BY-NC": _cc_variant("nc"),
    "CC-BY-NC-SA": _cc_variant("nc", "sa"),
    "CC-BY-NC-ND": _cc_variant("nc", "nd"),
}
#: Every paragraph that one of these tests accepts holds one of these words, or one of TERMS.
MARKS = (
    r"apache|bsd|mozilla|mpl|isc|affero|lesser|creative|cc|general\W+public|under\W+(?:the\W+)?mit"
    r"|hereby\W+granted|without\W+fee|and\W+use\W+in"
)
#: Words that deny what follows them.
DENIED = " (?:not|never|isn t|aren t|wasn t|no longer)(?: \\w+){0,2} (?:released|licen[sc]ed|distributed|available) "
UNKNOWN = "unknown"
#: Text that speaks of licences, permission or copyright, or sounds like a notice, but grants no
#: known licence.  The model is fitted on every second sentence and calibrated on the others.
OTHER_TEXT = (
    "All rights reserved",
    "Copyright by the authors, all rights reserved in every country",
    "She renewed her driver's license last week",
    "He lost his fishing license in the storm",
    "The restaurant lost its license to serve wine after the inspection",
    "A hotel needs a license from the city to sell food and drinks",
    "No part of this publication may be copied without written permission of the publisher",
    "Pictures from this book may not be copied without the permission of the artist",
    "The software is licensed, not sold, under the terms of your agreement with the vendor",
    "Your vendor may end this agreement if you copy the software for other persons",
    "A license plate was found near the public library in version two of the story",
    "The police read the license plate of the general's car in public",
    "Students need permission from the general office to use the source material",
    "Visitors may use the source of this river with the permission of the office",
    "The committee discussed the license fees for commercial broadcasters",
    "Commercial stations pay fees for their license every year",
    "This warranty does not cover damage caused by use under other conditions",
    "The conditions of this warranty are limited to the use of the product at home",
    "The album was released under the title of its first song",
    "The song was released under her own name in May",
    "The film was released under the name of another studio",
    "Both prisoners were released under the supervision of a judge",
    "The leaflets were distributed under the bridge",
    "Food was distributed under the direction of the public hospital",
    "The general opened the new public school in version three of the plan",
    "The work of the foundation is free to the public and open all day",
)
#: A paragraph that holds one of these, in any case, speaks of licences.
TERMS = "licen[sc]|permission|redistribut|copyright|creative commons|\\bcc[ -]by|gpl"
#: Words around a notice in training, so that its own words decide.
SETTINGS = ("{}", "{}.", "Copyright (c) the authors. {}", "{} See the file for details.", "Note: {}")
FEATURES = 1 << 12
#: Share of other text that may pass as a known licence before templates are compared.
FALSE_ALARMS = 0.01
#: Share of a template's words that a paragraph must hold.
SHARED_WORDS = 0.6
#: Letters of a line up to which it may go on in the next one, and lines of the longest notice.
WRAPPED = 100
RUN_LINES = 8


def _all_words(text: str) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _rows(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """A small table of ``family`` and ``text``, made inside Spark."""
    values = [F.struct(F.lit(a).alias("family"), F.lit(b).alias("text")) for a, b in rows]
    return spark.range(1).select(F.inline(F.array(*values)))


def _templates() -> list[tuple[str, str]]:
    return [(family, text) for family, texts in TEMPLATES.items() for text in texts]


def training_rows(spark: SparkSession) -> DataFrame:
    """``text``, ``family`` and ``unseen``: every notice in every setting, whole and with words left out."""
    rows = _rows(spark, _templates() + [(UNKNOWN, text) for text in OTHER_TEXT])
    unseen = F.col("text").isin(*OTHER_TEXT[1::2]).alias("unseen")
    settings = F.array(*map(F.lit, SETTINGS))
    rows = rows.select("family", "text", unseen, F.explode(settings).alias("setting"))
    rows = rows.select(
        "family",
        "unseen",
        F.replace("setting", F.lit("{}"), F.col("text")).alias("text"),
        F.explode(F.sequence(F.lit(0), F.lit(3))).alias("draw"),
    )
    # Draw 0 is the whole text; the others lose about one word in eight.
    kept = F.filter(
        F.split("text", " "),
        lambda word, at: (F.col("draw") == 0) | (F.abs(F.xxhash64(word, at, "draw")) % 8 != 0),
    )
    return rows.select("family", "unseen", F.array_join(kept, " ").alias("text"))


class LicenseModel:
    """The fitted n-gram classifier, its families and the least probability of a known licence."""

    def __init__(self, stages: PipelineModel, families: list[str], least: float):
        self.stages = stages
        self.families = families
        self.least = least

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Adds ``scores`` by family, and ``confidence`` that it is a known one, to rows with ``text``."""
        scored = self.stages.transform(paragraphs).withColumn("scores", vector_to_array("probability"))
        unknown = F.element_at("scores", self.families.index(UNKNOWN) + 1)
        return scored.select(*paragraphs.columns, "scores", (1 - unknown).alias("confidence"))


def train(spark: SparkSession) -> LicenseModel:
    """Fit on notices and half of the other text; the other half sets the least confidence."""
    families = [*TEMPLATES, UNKNOWN]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    rows = training_rows(spark).withColumn("label", number.cast("double"))
    stages = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
            LogisticRegression(regParam=0.002, elasticNetParam=0.5, maxIter=40),
        ]
    ).fit(rows.where(~F.col("unseen")))
    model = LicenseModel(stages, families, 0.0)
    others = model.classify(rows.where("unseen").select("text"))
    least = others.agg(F.percentile("confidence", F.lit(1 - FALSE_ALARMS))).first()[0]
    return LicenseModel(stages, families, max(0.5, least))


def _paragraphs(documents: DataFrame) -> DataFrame:
    """Every line, and every run of wrapped lines from each of them on, that a template could confirm.

    ``document`` numbers the rows of ``documents``, as ids can repeat.
    """
    looked_at = rf"(?i)\b(?:{MARKS})\b|{TERMS}"

    def short(line: Column) -> Column:
        return (F.length(line) <= WRAPPED) & (F.trim(line) != "")

    def run(line: Column, at: Column) -> Column:
        after = F.slice("lines", at + 1, RUN_LINES)
        wrapped = short(line) & F.coalesce(short(F.get("lines", at + 1)), F.lit(False))
        return F.struct(line.alias("line"), F.when(wrapped, F.array_join(after, " ")).alias("run"))

    lines = (
        documents.where(F.col("text").rlike(looked_at))
        .select("doc_id", F.monotonically_increasing_id().alias("document"), F.split("text", "\n").alias("lines"))
        .select("doc_id", "document", F.posexplode(F.transform("lines", run)).alias("paragraph", "found"))
    )
    kinds = F.array(
        F.struct(F.col("found.line").alias("text"), F.lit(False).alias("is_run")),
        F.struct(F.col("found.run").alias("text"), F.lit(True).alias("is_run")),
    )
    rows = lines.select("doc_id", "document", "paragraph", F.inline(kinds))
    return rows.where(F.col("text").rlike(looked_at))


def license_statements(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """``doc_id``, ``paragraph``, ``text``, ``family``, ``confidence`` and ``shared``.

    One row for each paragraph that states a known licence or speaks of licences
    at all; ``paragraph`` is the number of its first line, from 0.  Notices wrapped
    over several lines are one paragraph of up to ``RUN_LINES`` lines.  The family is
    unknown if the classifier isn't sure, if no template confirms one, or if the
    paragraph denies it; ``shared`` is the best template's share of common words.
    NULL and empty texts have no row.
    """
    words = F.col("words")
    plain = F.concat(F.lit(" "), F.array_join("all_words", " "), F.lit(" "))
    templates = F.array(
        *(
            F.struct(
                F.lit(at).alias("place"),
                F.lit(family).alias("family"),
                F.lit(VARIANTS[family]).alias("variant"),
                F.array(*map(F.lit, sorted(set(re.findall(r"[^\W_]+", text.lower()))))).alias("words"),
            )
            for at, (family, texts) in enumerate(TEMPLATES.items())
            for text in texts
        )
    )

    def compare(template: Column) -> Column:
        shared = F.size(F.array_intersect(words, template["words"])) / F.size(template["words"])
        return F.struct(
            F.when(F.regexp_like("plain", template["variant"]), shared).otherwise(0.0).alias("shared"),
            F.get("scores", template["place"]).alias("score"),
            template["family"].alias("family"),
        )

    confirmed = F.filter(F.transform(templates, compare), lambda x: x["shared"] >= SHARED_WORDS)
    likeliest = F.array_max(F.transform(confirmed, lambda x: F.struct(x["score"], x["shared"], x["family"])))
    sure = (F.col("confidence") >= model.least) & ~F.col("plain").rlike(DENIED)
    # Few paragraphs speak of licences.  Stored, they are found, classified and split only once,
    # however many templates are compared.
    judged = model.classify(saved(_paragraphs(documents))).withColumn("all_words", _all_words("text"))
    found = (
        saved(judged.withColumns({"words": F.array_distinct("all_words"), "plain": plain}))
        .withColumn("best", F.when(sure, likeliest))
        .select(
            "doc_id",
            "document",
            "paragraph",
            "text",
            "is_run",
            F.coalesce("best.family", F.lit(UNKNOWN)).alias("family"),
            "confidence",
            F.coalesce("best.shared", F.lit(0.0)).alias("shared"),
        )
    )
    known = F.col("family") != UNKNOWN
    found = found.where(known | (~F.col("is_run") & F.col("text").rlike(f"(?i){TERMS}")))
    return _without_overlaps(saved(found), known).drop("document", "is_run")


def _without_overlaps(found: DataFrame, known: Column) -> DataFrame:
    """One row for each notice, of the runs and lines that show it."""
    document = Window.partitionBy("document").orderBy("paragraph")
    family = Window.partitionBy("document", "family").orderBy("paragraph")
    lines = F.max(~F.col("is_run") & known).over(family.rangeBetween(0, RUN_LINES - 1))
    rank = F.when(F.col("is_run"), F.struct("shared", "paragraph"))
    around = F.max(rank).over(family.rangeBetween(1 - RUN_LINES, RUN_LINES - 1))
    # A run gives way to a line that says the same, and to a run that says more of it or starts later.
    found = found.withColumn("kept", ~F.col("is_run") | (~lines & (rank == around)))
    inside = F.max(F.col("kept") & F.col("is_run")).over(document.rangeBetween(1 - RUN_LINES, 0))
    found = found.where("kept").withColumn("inside", inside)
    return found.where(known | ~F.col("inside")).drop("kept", "inside")
