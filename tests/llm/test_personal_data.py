"""Detection and replacement of personal data; all names, numbers and addresses are made up for the tests."""

import pytest

from activity_lake.llm.pii_surrogates import Surrogates


@pytest.mark.parametrize("kind, value", [
    ("phone", "06 12 34 56 78"), ("phone", "0612345678"), ("phone", "030 1234567"), ("phone", "612 345 678"), ("phone", "612 34 56 78"),
    ("ip", "2001:db8::8a2e:370:7334"), ("ip", "2001:db8:0:0:0:8a2e:370:7334"), ("email", "王小明@mail.example.org")])
def test_value_is_found_and_replaced(kind, value):
    text, spans = Surrogates("key").replace(f"see {value}, please")
    assert [k for k, _, _ in spans] == [kind]
    assert value.split("@")[0] not in text and text.startswith("see ") and text.endswith(", please")


def test_listed_given_names_need_no_title():
    text, spans = Surrogates("key").replace("Then Anna Smith left. Smith and Anna met; Paul went.")
    assert [k for k, _, _ in spans] == ["name"] * 4
    assert "Smith" not in text and "Anna" not in text and text.endswith("Paul went.")


def test_one_value_has_one_surrogate_in_every_spelling():
    s = Surrogates("key")
    digits = lambda value: "".join(filter(str.isdecimal, s.of("phone", value)))
    assert digits("+33 6 12 34 56 78")[2:] == digits("06 12 34 56 78")[1:]
    assert s.of("ip", "2001:db8::1") == s.of("ip", "2001:0db8:0:0:0:0:0:1")


@pytest.mark.parametrize("letters", ["אבגדהוזחטיכלמ", "กขคงจฉชซ", "ãõåæøðþý", "かきくけこ", "٠١٢٣٤٥٦٧٨٩"])
def test_letters_of_any_script_are_permuted(letters):
    s = Surrogates("key")
    values = {a + b + c for a in letters for b in letters for c in letters}
    new = {v: s.permuted(v, "t") for v in values}
    assert len(set(new.values())) == len(values) and not any(v == n for v, n in new.items())


@pytest.mark.parametrize("text", ["at 12:30:45 sharp", "std::vector", "in 2001 2002 2003", "1 612 345 678 people", "a :: b 1"])
def test_other_text_stays(text):
    assert Surrogates("key").replace(text) == (text, [])


def test_short_values_never_stay():
    s = Surrogates("key")
    letters = "abcdefghijklmnopqrstuvwxyz"
    for kind, ending in (("name", ""), ("email", "@a.org")):
        values = [a + b + ending for a in letters for b in letters]
        new = [s.of(kind, v) for v in values]
        assert len(set(new)) == len(values) and not any(v.split("@")[0] == n.split("@")[0] for v, n in zip(values, new))
