"""Licence notices in documents, found through a positional index of rare words.

Each known notice has a key phrase that must stand in a text word for word.
The index holds the two words of every key phrase that the fewest documents
contain, with their places in the notice.  A document is looked up by those
words; where both stand at the distance the notice gives them, the whole key
phrase is verified and the notice's other words are compared.  Everything is a
projection of one row, so nothing is shuffled but the word statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters, digits and everything beyond ASCII; the other ASCII characters separate words.
# Java matches a class of what belongs to words ten times as fast as one of what doesn't.
WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]+"

# Label, key phrase, and the usual notice around it.
NOTICES = [
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "licensed under the gnu general public license version 3"),
    ("lgpl", "lesser general public license", "licensed under the gnu lesser general public license version 3"),
    ("agpl", "affero general public license", "licensed under the gnu affero general public license version 3"),
    ("bsd", "bsd license", "released under the bsd license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("epl", "eclipse public license", "under the terms of the eclipse public license v 2 0"),
    ("boost", "boost software license", "distributed under the boost software license version 1 0"),
    ("unlicense", "unencumbered software released into the public domain",
     "this is free and unencumbered software released into the public domain"),
] + [(f"cc-{kind}", f"cc {kind} {version}".replace("-", " "),
      f"licensed under cc {kind} {version}".replace("-", " "))
     for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd") for version in ("2 0", "3 0", "4 0")]


NOTICE_TYPE = "array<struct<label:string,phrase:string,first_word:int,coverage:double>>"

# Where each phrase of the index stands, from the places of its rarest words (_hits).  ``{index}``
# holds the notices; words are compared with A-Z as a-z.
FOUND = """
flatten(transform(_hits, hit -> transform(
    filter({index}, e -> e.rarest = {lower}(_words[hit]{low})
        and hit >= e.rarest_at
        and {lower}(get(_words, hit - e.rarest_at + e.second_at){low}) = e.second
        and {lower}(array_join(slice(_words, hit - e.rarest_at + 1, e.key_words), ' '){low}) = e.phrase),
    e -> named_struct('label', e.label, 'phrase', e.phrase, 'first_word', hit - e.rarest_at,
        'coverage', size(filter(e.words, (w, i) ->
            {lower}(get(_words, hit - e.rarest_at - e.key_at + i){low}) <=> w)) / size(e.words)))))
"""
LOWER = {"lower": "translate", "low": ", 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"}


def _words(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), r'{WORD}', 0)"


def document_frequencies(docs: DataFrame, words: set[str]) -> dict[str, int]:
    """In how many of all documents each of ``words`` occurs."""
    found = docs.select(F.explode(F.array_distinct(F.expr(_words("lower(text)")))).alias("word"))
    counts = found.where(F.col("word").isin(*words)).groupBy("word").count()
    # One row at most for each of the given words.
    return dict.fromkeys(words, 0) | {r["word"]: r["count"] for r in counts.collect()}


def build_index(docs: DataFrame, notices: list[tuple[str, str, str]] = NOTICES) -> list[dict]:
    """Index ``notices`` by the two words of each key phrase that are rarest in ``docs``.

    Places of words count from the start of the key phrase (``key_at`` from that of the notice).
    """
    seen_in = document_frequencies(docs, {w for _, key, _ in notices for w in key.split()})
    index = []
    for label, phrase, notice in notices:
        words, key = notice.split(), phrase.split()
        first, second = sorted(range(len(key)), key=lambda i: (seen_in[key[i]], i))[:2]
        index.append({
            "label": label, "phrase": phrase, "key_words": len(key), "words": words,
            "key_at": next(i for i in range(len(words)) if words[i:i + len(key)] == key),
            "rarest": key[first], "rarest_at": first, "second": key[second], "second_at": second})
    return index


def _literal(value: object) -> str:
    if isinstance(value, list):
        return f"array({', '.join(map(_literal, value))})"
    if isinstance(value, dict):
        return f"named_struct({', '.join(f'{_literal(k)}, {_literal(v)}' for k, v in value.items())})"
    return repr(value)


def scan_licenses(docs: DataFrame, index: list[dict] | None = None) -> DataFrame:
    """Licence notices in every document.

    Returns one row per row of ``docs`` (doc_id, text): doc_id; n_words; and
    notices, an array of (label, phrase, first_word, coverage) for every place
    of every key phrase, by place.  Words count from 0; coverage is the share of the
    usual notice that stands around the phrase.  A NULL or empty text has no
    words and no notices; a NULL doc_id and repeated rows are passed on; other
    columns are ignored.
    """
    index = build_index(docs) if index is None else index
    rarest = sorted({e["rarest"] for e in index})
    # Few texts hold such a word at all; a search of the text tells, before words are compared.
    part_of_word = WORD.removesuffix("+")
    looked_up = F.col("text").rlike(f"(?<!{part_of_word})(?i:{'|'.join(rarest)})(?!{part_of_word})")
    places = F.expr(f"""filter(transform(_words, (w, i) -> if(lower(w) in ({', '.join(map(_literal, rarest))}),
                                                              i, null)), i -> i is not null)""")
    rows = docs.select("doc_id", F.expr(_words("text")).alias("_words"), looked_up.alias("_looked_up"))
    rows = rows.withColumn("_hits", F.when(F.col("_looked_up"), places))
    found = F.expr(FOUND.format(index=_literal(index), **LOWER))
    by_place = F.array_sort(found, lambda a, b: a["first_word"] - b["first_word"])
    return rows.select("doc_id", F.size("_words").cast("long").alias("n_words"),
                       F.coalesce(by_place, F.array().cast(NOTICE_TYPE)).alias("notices"))
