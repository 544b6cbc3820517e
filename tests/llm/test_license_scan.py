"""Licence scan on small made-up documents."""

from encore.llm.license_scan import TEMPLATES, licence_words, run_license_scan, scan_licenses


def test_phrases_and_texts(spark, tmp_path):
    mit, gpl = TEMPLATES[0][1], dict(TEMPLATES)["gpl-3"]
    broken = mit.replace("free of charge", "gratis, free of any charge").replace("merge, ", "")
    texts = [
        "Released UNDER the MIT-License. And again: under the mit license, under the mit license",
        f"é intro {broken} outro",
        f"This work is {gpl}.",
        "cc by nc apache license version 2",
        "under the mit", "", None, "the of to and in the software is", " ".join(licence_words(mit)[:30]),
        "license",  # continues the words of no other row
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in run_license_scan(spark, str(tmp_path)).collect()}
    assert [(got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].labels)] == [(15, 3, 1, 11, "mit")]
    assert (got[1].base_labels, got[1].labels, got[1].first_word) == ("", "mit", None) and 0.8 <= got[1].score < 1
    assert got[1].spans[0].start == 2 and got[1].spans[0].end == got[1].n_words - 1
    assert (got[2].labels, got[2].n_base, got[2].score) == ("gpl-3", 0, 1.0)
    assert (got[3].labels, got[3].n_base, got[3].first_word, got[3].last_word) == ("apache-2,cc-by-nc", 2, 0, 3)
    assert [(got[i].labels, got[i].score) for i in range(4, len(texts))] == [("", 0.0)] * (len(texts) - 4)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_one_word_names_another_licence(spark):
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License " \
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    cc = "licensed under a Creative Commons {} 4.0 International License"
    texts = {
        cc.format("Attribution-NonCommercial-NoDerivatives"): ["cc-by-nc-nd"],
        cc.format("Attribution-NonCommercial-ShareAlike"): ["cc-by-nc-sa"],
        cc.format("Attribution-NonCommercial"): ["cc-by-nc"],
        cc.format("Attribution-NoDerivatives"): ["cc-by-nd"],
        cc.format("Attribution-ShareAlike"): ["cc-by-sa"],
        cc.format("Attribution"): ["cc-by"],
        "licensed under the GNU Affero General Public License, version 3": ["agpl-3"],
        "licensed under the GNU Lesser General Public License, version 3": ["lgpl-3"],
        "licensed under the GNU Imaginary General Public License, version 3": [],
        notice.format("General"): ["gpl"],
        notice.format("Lesser General"): ["lgpl"],
        notice.format("Affero General"): ["agpl"],
        f"{cc.format('Attribution')} and {notice.format('General')}": ["cc-by", "gpl"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [s.label for s in r.spans] for r in scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
