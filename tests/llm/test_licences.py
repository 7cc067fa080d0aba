"""Licence matches against a plain Dice coefficient over all templates."""

from __future__ import annotations

from shelterspark.llm import licences
from shelterspark.llm.licences import MIN_DICE, TEMPLATES, TEXTS, Matcher, normalised, word_pairs


def dice(a, b):
    a, b = word_pairs(normalised(a)), word_pairs(normalised(b))
    return 2 * (a & b).total() / (a.total() + b.total()) if a or b else 0.0


def test_size_bounds_lose_no_template():
    matcher = Matcher()
    for name, text in TEMPLATES:
        words = text.split()
        for cut in range(0, len(words), max(1, len(words) // 12)):
            passage = " ".join(words[cut:] + ["extra"] * (cut // 3))
            best = max((dice(passage, other), n) for n, other in TEMPLATES)
            match = matcher.best(normalised(passage))
            assert (match is None) == (best[0] < MIN_DICE)
            assert match is None or match[0] == best[0]


def test_licences_are_found_in_lines_blocks_and_whole_texts(spark, odd_documents):
    mit = next(text for name, text in TEMPLATES if name == "MIT" and len(text) > 100)
    words = mit.split()
    wrapped = "\n".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9))
    rows = {
        1: ("some prose\nReleased under the MIT License.\nmore prose", ["MIT"]),
        2: ("prose before\n\n" + wrapped.lower() + "\n\nprose after " * 80, ["MIT"]),
        3: (wrapped.replace("\n", "\n\n"), ["MIT"]),
        4: ("LICENSED UNDER CC BY-NC 4.0\nThis work is licensed under the GNU General Public License, version 3", ["CC-BY-NC-4.0", "GPL-3.0"]),
        5: ("we released the bird under the bridge", []),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in rows.items()], "doc_id long, text string")
    found = docs.select("doc_id", licences.licences("text").alias("found")).collect()
    assert {r.doc_id: [f.name for f in r.found] for r in found} == {i: names for i, (_, names) in rows.items()}
    assert all(r.found == [] for r in odd_documents.select(licences.licences("text").alias("found")).collect())


def test_licences_are_found_wherever_they_start():
    mit = next(text for name, text in TEMPLATES if name == "MIT" and len(text) > 100)
    paragraphs = mit.replace("conditions: The", "conditions:\n\nThe").replace("Software. THE", "Software.\n\nTHE")
    prose = "the heron stood in the shallow water and waited for the fish " * 40
    found = lambda text: [name for _, name in Matcher().scan(text)]
    assert paragraphs.count("\n\n") == 2
    assert found(f"{prose}\n\n{paragraphs}\n\n{prose}") == ["MIT"]
    assert found(f"{prose} {mit} {prose}") == ["MIT"]
    assert found("Released under the MIT License. See LICENSE for details.") == ["MIT"]
    assert found(f"{prose} This work is licensed under the GNU General Public License, version 3. {prose}") == ["GPL-3.0"]
    assert found(f"{prose} Licensed under CC BY 4.0. {prose} Licensed under CC BY-SA 4.0. {prose}") == ["CC-BY-4.0", "CC-BY-SA-4.0"]
    assert found(prose) == []


def test_whole_licences_and_file_headers_are_found_by_name():
    prose, matcher = "the heron stood in the shallow water and waited for the fish " * 40, Matcher()
    names = {name for name, _ in TEXTS}
    assert names >= {"BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Apache-2.0"}
    for name, text in TEXTS:
        assert [n for _, n in matcher.scan(f"{prose}\n{text}\n{prose}")] == [name]
    header = next(text for name, text in TEXTS if name == "GPL-3.0" and len(text) < 1000)
    commented = "\n".join(f" * {line}" for line in header.split("\n"))
    assert [n for _, n in matcher.scan(f"/*\n{commented}\n */\nint main() {{}}")] == ["GPL-3.0"]


def test_no_documents(no_documents):
    assert no_documents.select(licences.licences("text").alias("found")).count() == 0
