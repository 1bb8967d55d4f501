"""Message files and a CSV file of messages give the same parsed messages."""

from __future__ import annotations

import csv

import pytest

from recordlens import jobs
from recordlens.plans import emails as E

# Two messages made up for this test; the first has a body of several lines.
MESSAGES = {
    "doe-j/sent/1.": 'Message-ID: <1@x>\nDate: Mon, 14 May 2001 16:39:00 -0700 (PDT)\nFrom: jo@example.com\nTo: al@example.com,\n\tbo@example.com\nSubject: "Gas", storage\n\nFirst line, "quoted"\n\nlast line\n',
    "doe-j/inbox/2.": "Message-ID: <2@x>\nFrom: al@example.com\nTo: jo@example.com\nSubject: Re\n\nYes\n",
}


def test_folder_and_csv_give_the_same_messages(spark, tmp_path):
    for name, text in MESSAGES.items():
        path = tmp_path / "mail dir" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    with open(tmp_path / "mail.csv", "w", newline="", encoding="utf-8") as out:
        csv.writer(out).writerows([("file", "message"), *MESSAGES.items()])
    for source in ("mail dir", "mail.csv"):
        out = str(tmp_path / f"tables of {source}")
        form = "csv" if source == "mail.csv" else "folder"
        jobs.main(["mail-archive", "--archive", str(tmp_path / source), "--form", form, "--out", out])
        raw = {r.file: r for r in E.load_raw(spark, out).collect()}
        assert {f: r.message for f, r in raw.items()} == MESSAGES
        assert all(r.modified_at is not None for r in raw.values())
        edges = E.load_edges(spark, out).select("sender", "recipient").collect()
        assert sorted(map(tuple, edges)) == [
            ("al@example.com", "jo@example.com"), ("jo@example.com", "al@example.com"), ("jo@example.com", "bo@example.com"),
        ]


def test_bytes_that_are_not_utf8(spark, tmp_path):
    from recordlens.sources.mail_archive import read_mail_folder

    (tmp_path / "1.").write_bytes(b"From: a@x\n\ncaf\xe9")
    assert [r.message for r in read_mail_folder(spark, str(tmp_path)).collect()] == ["From: a@x\n\ncaf�"]


def test_hidden_names_and_empty_files_are_read(spark, tmp_path):
    from recordlens.sources.mail_archive import read_mail_folder

    # made-up texts
    files = {"a/_sent_mail/1.": "one", "a/.x/in/_y/2.": "two", "a/in[b]ox/_3": "three", "a/in[b]ox/.4": "four", "a/_5=6": "five", "7.": "seven", "_e/8.": "", ".9": ""}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    found = read_mail_folder(spark, str(tmp_path)).collect()
    assert sorted((r.file, r.message) for r in found) == sorted(files.items())
    assert len({r.modified_at.date() for r in found}) == 1


@pytest.mark.parametrize("ends", ["\n", "\r\n"])
def test_copies_odd_texts_and_other_columns(spark, tmp_path, ends):
    from recordlens.sources.mail_archive import load_archive

    # made-up texts
    texts = {"a/1.": "", "a/2.": ' "x", \\ \\"\r\n\r\n\ty\rz \n', "_b/3.": "é \u4f60 ,,\n\n", "a/4.": "\\", "a/5.": "NULL"}
    (tmp_path / "mail").mkdir()
    for n in range(2):  # the second file repeats the first one's messages
        with open(tmp_path / "mail" / f"{n}.csv", "w", newline="", encoding="utf-8") as out:
            csv.writer(out, lineterminator=ends).writerows([("size", "message", "no, yes", "file"), *((len(m), m, "", f) for f, m in texts.items())])
    found = load_archive(spark, str(tmp_path / "mail")).collect()
    assert sorted((r.file, r.message) for r in found) == sorted(texts.items())
