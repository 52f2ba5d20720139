import re

from premia.llm import licences

from .conftest import ODD_TEXTS


def places(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for label, phrase in licences.PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return (len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found})))


def test_phrases_equal_a_plain_search_and_notices_are_found(docs, prose):
    texts = [prose(20, 1) + " Licensed under the Apache License, Version 2.0.", "MIT license mit License\nGNU  General-Public LICENSE",
             "mıt license cc by CC-BY CC BY-NC 4.0", "Released under an MIT License.", "GNU general public", "K cc by",
             "Redistribution & use in source and binary forms", "licensed under the GNU General Public License, version 3.",
             "Redistribution and use in source and binary forms, with or without changes, are permitted", "cc " * 50 + "by"]
    rows = {r.doc_id: r for r in licences.licence_report(docs(texts + ODD_TEXTS)).collect()}
    assert len(rows) == len(texts + ODD_TEXTS)
    for i, text in enumerate(texts + ODD_TEXTS):
        assert rows[i][1:6] == places(text), text
        assert set(filter(None, rows[i].base_labels.split(","))) <= set(rows[i].labels.split(",")) and 0 <= rows[i].score <= 1
    assert "apache-2.0" in rows[0].labels and "gpl-3.0" in rows[7].labels
    assert rows[8].labels == "bsd" and rows[6].labels == ""
    assert licences.licence_report(docs([])).count() == 0


def test_standard_headers_and_titles_are_told_apart(docs):
    header = """# This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU {} as published by
        # the Free Software Foundation, either version {} of the License, or
        # (at your option) any later version."""
    isc = "Permission to use, copy, modify, and{} distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        header.format("General Public License", 3): "gpl,gpl-3.0",
        header.format("General Public License", 2): "gpl,gpl-2.0",
        header.format("Affero General Public License", 3): "agpl-3.0",
        header.format("Lesser General Public License", 3): "lgpl",
        "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007": "agpl-3.0",
        isc.format("/or") + ", provided that the above copyright notice and this": "isc",
        isc.format("") + ", provided that the above copyright notice and this": "isc",
        isc.format("/or") + ". THE SOFTWARE IS PROVIDED \"AS IS\"": "0bsd",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
        "free software that anyone may use for any purpose, published by a public foundation": "",
    }
    rows = {r.doc_id: r.labels for r in licences.licence_report(docs(list(texts))).collect()}
    assert [rows[i] for i in range(len(texts))] == list(texts.values())


def test_rows_that_share_an_id_or_have_none_are_read_each_for_itself(docs):
    whole = "Licensed under the Apache License, Version 2.0."
    half = "licensed under the GNU General Public License"
    rows = [(None, whole + " MIT License"), (1, half), (1, half), (1, whole), (None, None)]
    got = sorted((r.doc_id or 0, r.n_base, r.labels) for r in licences.licence_report(docs(rows)).collect())
    assert got == [(0, 0, ""), (0, 2, "apache,apache-2.0,mit"), (1, 1, "apache,apache-2.0"), (1, 1, "gpl"), (1, 1, "gpl")]
