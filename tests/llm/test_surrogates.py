"""Surrogates keep people apart and together. All names and addresses are made up for the tests."""

from postpulse.llm import surrogates


def replaced(spark, *texts):
    frame = spark.createDataFrame([(i, text, "mine") for i, text in enumerate(texts)], "doc_id long, text string, found string")
    rows = surrogates.replace_personal_data(frame, "key").collect()
    assert {row["found"] for row in rows} <= {"mine"}
    return [row["text"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_a_family_keeps_one_surname(spark):
    pair, cyrillic = replaced(spark, "Mr Smith and Mrs Smith", "господин Иванов и госпожа Иванова")
    words = pair.split()
    assert words[1] == words[4] != "Smith"
    words = cyrillic.split()
    assert words[4] == words[1] + "а" and "Иван" not in cyrillic


def test_later_mentions_without_a_title_are_replaced(spark):
    first, other = replaced(spark, "Ms Ada Byron left. Byron's friend wrote to Ada. BYRON!", "Byron is a town; Dr Byron isn't.")
    words = first.split()
    given, surname = words[1], words[2]
    assert first == f"Ms {given} {surname} left. {surname}'s friend wrote to {given}. {surname.upper()}!"
    assert other == f"{surname} is a town; Dr {surname} isn't."


def test_different_people_stay_apart(spark):
    letters = "abcdefghijklmnopqrst"
    names = [f"Q{a}{b}{c}" for a in letters for b in letters for c in letters]
    texts = [f"{('Mr', 'Ms', 'Dr')[i % 3]} {name}" for i, name in enumerate(names)]
    assert len({text.split()[1] for text in replaced(spark, *texts)}) == len(names)


def test_long_network_addresses_are_replaced(spark):
    kept = ["at 12:30:45", "std::vector and a::b", "ratio 3:4"]
    found = replaced(spark, "from 2001:db8:0:1::7 now", "to fe80::1.", *kept)
    assert "0:1::7" not in found[0] and "fe80" not in found[1] and found[2:] == kept
    assert found[0].startswith("from 2001:db8:") and found[0].endswith(" now")


def test_no_documents(spark):
    assert surrogates.replace_personal_data(spark.createDataFrame([], "doc_id long, text string"), "key").isEmpty()
