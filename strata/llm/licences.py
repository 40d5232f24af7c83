"""Licence notices in texts, by phrases and by the positions of rare words.

Every licence has a template. Its rarest words, counted over all texts, go into an index
with their positions. A text that has several of them at the same distances as the template
is a candidate, and it gets the licence's label if it also has the licence's key phrase.
The names of licences are short templates of their own, as most texts only refer to one.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import free_name, saved

#: Short mentions that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label -> (key phrase, notice).
TEMPLATES = {
    "apache-2": ("in compliance with the license", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    "bsd": ("redistribution and use in source and binary forms", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "cc-by-nc": ("creative commons attribution noncommercial", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-sa": ("creative commons attribution sharealike", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "gpl": ("gnu general public license", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "isc": ("with or without fee is hereby granted", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "mit": ("permission is hereby granted free of charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    "mpl-2": ("mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"),
    "unlicense": ("free and unencumbered software", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"),
}

#: Name -> label. A name is its own key phrase, and all its telling words must stand as in it.
NAMES = {
    "apache license 2 0": "apache-2", "apache 2 0 license": "apache-2", "bsd license": "bsd", "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa", "cc by sa": "cc-by-sa", "gnu general public license": "gpl", "gnu gpl": "gpl", "isc license": "isc", "the mit license": "mit",
    "mozilla public license 2 0": "mpl-2", "mozilla public license v 2 0": "mpl-2", "mozilla public license version 2 0": "mpl-2", "the unlicense": "unlicense",
}

#: Everything in ASCII but digits and small letters separates words; other characters are part of them.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rare words that the index has of each notice, and how many must stand as in the template.
RARE, AGREE = 8, 4


def template_words(text: str) -> list[str]:
    return [w for w in re.split(_BETWEEN, text.lower()) if w]


def plain_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case, a blank before and after each.

    ``lower`` is fast, but also turns the Kelvin sign and the dotted capital I into ASCII
    letters; texts that have them are translated letter by letter.
    """
    text = F.coalesce(text, F.lit(""))
    odd = F.contains(text, F.lit("K")) | F.contains(text, F.lit("İ"))
    small = F.when(odd, F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.lower(text))
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(small, _BETWEEN, " ")), F.lit(" "))


def _places(words: Column, phrase: str) -> Column:
    """The first word, from 0, of every place where the phrase stands."""
    parts = phrase.split(" ")
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i) == parts[0])
    return F.filter(starts, lambda i: F.array_join(F.slice(words, i + 1, F.lit(len(parts))), " ") == phrase)


def scan_licences(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] | None = None, templates: dict[str, tuple[str, str]] | None = None,
                  names: dict[str, str] | None = None) -> DataFrame:
    """``docs`` without the text, with n_words, n_base, first_word, last_word, base_labels,
    labels and score.

    The n_base places are those of ``phrases``; first_word and last_word are the smallest and
    largest of them, null if there is none. base_labels are their labels, labels also those
    of the templates and names found (distinct, sorted, joined by commas). score is 1 with a
    phrase, else the largest share of a template's rare words that stand as in it. Null and
    empty texts have no words. Columns of these names are replaced.
    """
    phrases, templates = PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates
    names = NAMES if names is None else names
    # (label, key phrase, words, how many of the rare ones must stand as in the template)
    known = [(label, key, template_words(notice), AGREE) for label, (key, notice) in templates.items()]
    known += [(label, name, template_words(name), RARE) for name, label in names.items()]
    new = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    plain, words, places, hits, keys, row, found, held = (free_name(docs, x) for x in ("plain", "words", "places", "hits", "keys", "row_no", "found", "held"))
    docs = docs.withColumn(plain, plain_words(F.col(text_col))).drop(text_col, *new)

    # Words of most licences tell them apart least: they are never the rare ones.
    spread = defaultdict(set)
    for label, _, own, _ in known:
        for word in own:
            spread[word].add(label)
    telling = sorted(w for w, of in spread.items() if 2 * len(of) <= len({label for label, *_ in known}))

    has = lambda phrase: F.contains(F.col(plain), F.lit(f" {phrase} "))
    size = F.octet_length(plain) - F.octet_length(F.replace(F.col(plain), F.lit(" "), F.lit(""))) - 1
    listed = F.split(F.trim(F.col(plain)), " ")
    none = F.array().cast("array<struct<at:int,label:string>>")

    def labelled(phrase: str, label: str) -> Column:
        at = F.transform(_places(F.col(words), phrase), lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))
        return F.when(has(phrase), at).otherwise(none)

    base = F.flatten(F.array(none, *(labelled(*x) for x in phrases.items())))
    numbered = F.transform(F.col(words), lambda w, i: F.when(w.isin(telling), F.struct(w.alias("word"), i.alias("at"))))
    docs = docs.withColumn("n_words", F.when(F.trim(plain) == "", 0).otherwise(size).cast("long")).withColumn(words, listed)
    docs = docs.withColumns({places: base, keys: F.array_compact(F.array(*(F.when(has(key), n) for n, (_, key, _, _) in enumerate(known))))})
    # Without a key phrase there is nothing that positions could prove.
    docs = docs.withColumns({hits: F.when(F.size(keys) > 0, F.array_compact(numbered)), held: F.array_intersect(F.col(words), F.array(*map(F.lit, telling)).cast("array<string>"))}).drop(plain, words)
    docs = saved(docs.withColumn(row, F.monotonically_increasing_id()))

    df = dict(docs.select(F.explode(held).alias("word")).groupBy("word").count().collect())  # at most the words of the templates
    docs, postings = docs.drop(held), []
    for n, (label, _, own, agree) in enumerate(known):
        rare = sorted(set(own) & set(df), key=lambda w: (df[w], w))[:RARE]  # a word that no text has would only keep out one that tells
        postings += [(n, label, w, i, len(rare), min(agree, len(rare))) for i, w in enumerate(own) if w in rare]
    index = docs.sparkSession.createDataFrame(postings, "template int, label string, word string, template_at int, rare int, needed int")
    seen = docs.select(row, keys, F.explode(hits).alias("hit")).select(row, keys, "hit.word", "hit.at")
    lined_up = (seen.join(F.broadcast(index), "word").where(F.array_contains(F.col(keys), F.col("template")))
                .groupBy(row, "template", "label", "needed", (F.col("at") - F.col("template_at")).alias("shift"))
                .agg((F.count_distinct("word") / F.first("rare")).alias("share"), F.count_distinct("word").alias("n")))
    proven = (lined_up.where(F.col("n") >= F.col("needed")).groupBy(row)
              .agg(F.collect_set("label").alias(found), F.max("share").alias("score")))  # a set of the templates' labels
    labels = F.array_sort(F.array_distinct(F.col(f"{places}.label")))
    return (docs.join(proven, row, "left").withColumns({
        "n_base": F.size(places).cast("long"), "first_word": F.array_min(F.col(f"{places}.at")).cast("long"), "last_word": F.array_max(F.col(f"{places}.at")).cast("long"),
        "base_labels": F.array_join(labels, ","),
        "labels": F.array_join(F.array_sort(F.array_union(labels, F.coalesce(found, F.array().cast("array<string>")))), ","),
        "score": F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0)))})
        .drop(places, hits, keys, row, found))
