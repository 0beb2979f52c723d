import re
from ipaddress import ip_address

from jobmart.llm.surrogates import replace_personal_data

# Personal data made up for the test.
TEXTS = [
    "Call +1 (017) 555-7713 or +1-017-555-7713, mail jo.34@mail7.example.com or JO.34@mail7.example.com.",
    "Hosts 97.51.17.173 and 97.51.17.174; card 4532015112830366 or 4532-0151-1283-0366.",
    'token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"',
    "Mrs. Anna Smith met Mr. John Smith and Г-жа Анна Иванова.",
    "In 2023, 3.14 of 1,000,000 were fine: no data here.", "", None,
]


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def test_surrogates_keep_kind_format_and_identity(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    rows = {r.doc_id: r for r in replace_personal_data(docs, "secret").collect()}
    first = re.fullmatch(r"Call \+1 \((\d{3})\) (\d{3}-\d{4}) or \+1-(\d{3})-(\d{3}-\d{4}), mail (\S+@\S+) or (\S+@\S+)\.", rows[0].text)
    assert first[1] == first[3] and first[2] == first[4] and first[5] == first[6] and "7713" not in rows[0].text
    second = re.fullmatch(r"Hosts ([\d.]+) and ([\d.]+); card (\d{16}) or ([\d-]{19})\.", rows[1].text)
    assert second[1] != second[2] and all(int(o) < 256 for o in second[1].split("."))
    assert luhn(second[3]) and second[4].replace("-", "") == second[3] != "4532015112830366"
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', rows[2].text) and rows[2].text != TEXTS[2]
    women, man, russian = re.fullmatch(r"Mrs\. (\w+a \w+) met Mr\. (\w+o \w+) and Г-жа ([а-яА-Я]+а [а-яА-Я]+)\.", rows[3].text).groups()
    assert women.split()[1] == man.split()[1] != "Smith" and "Анна" not in russian
    assert [rows[k].text for k in (4, 5, 6)] == TEXTS[4:] and rows[4].n_replaced == 0


def test_different_numbers_never_meet(spark):
    docs = spark.range(10_000).selectExpr("id as doc_id", "concat(lpad(id % 1000, 3, '0'), '-', lpad(id div 1000, 2, '0'), '-0000') as text")
    assert replace_personal_data(docs, "k").select("text").distinct().count() == 10_000


def test_a_phone_number_without_separators_keeps_its_country_code_only(spark):
    # Phone numbers made up for the test.
    numbers = ["+14155551234", "+493055512345", "+353205551234"]
    docs = spark.createDataFrame(list(enumerate(numbers)), "doc_id int, text string")
    texts = [r.text for r in replace_personal_data(docs, "k").orderBy("doc_id").collect()]
    for old, new, kept in zip(numbers, texts, (2, 3, 4)):
        assert new != old and new[:kept] == old[:kept] and re.fullmatch(r"\+\d+", new) and len(new) == len(old)


def test_grouped_cards_ibans_and_ipv6_addresses(spark):
    # Personal data made up for the test.
    values = ["3782 822463 10005", "3056-930902-5904", "DE89370400440532013000", "DE89 3704 0044 0532 0130 00",
              "GB29NWBK60161331926819", "GB00ABCDEFGHIJKLMNOPQR", "2001:db8:85a3::8a2e:370:7334", "fe80:0:0:0:1:2:3:4"]
    docs = spark.createDataFrame([(k, f"See {v}, BIC") for k, v in enumerate(values)], "doc_id int, text string")
    rows = replace_personal_data(docs, "k").orderBy("doc_id").collect()
    new = [re.fullmatch(r"See (.*), BIC", r.text)[1] for r in rows]
    assert all(r.n_replaced == 1 for r in rows) and not set(new) & set(values)
    shape = lambda v: re.sub("[A-Z]", "A", re.sub(r"\d", "0", v))
    assert [shape(v) for v in new[:6]] == [shape(v) for v in values[:6]]
    assert all(luhn(re.sub(r"\D", "", v)) for v in new[:2])
    valid = lambda v: int("".join(str(int(c, 36)) for c in v[4:] + v[:4])) % 97 == 1
    assert [valid(v.replace(" ", "")) for v in new[2:6]] == [valid(v.replace(" ", "")) for v in values[2:6]]
    assert new[3].replace(" ", "") == new[2] and new[4][:2] == "GB"
    assert all(ip_address(v).version == 6 for v in new[6:])


def test_many_short_secrets_get_different_surrogates(spark):
    # Secrets made up for the test.
    docs = spark.range(300_000).selectExpr("id as doc_id", "concat('token=', lpad(id, 8, 'k')) as text")
    assert replace_personal_data(docs, "k").select("text").distinct().count() == 300_000


def test_odd_rows(odd_docs, no_docs):
    rows = replace_personal_data(odd_docs, "k")
    assert set(rows.columns) == set(odd_docs.columns)
    assert sorted(str(r.text) for r in rows.collect()) == sorted(str(r.text) for r in odd_docs.collect())
    assert replace_personal_data(no_docs, "k").count() == 0


def test_later_mentions_of_a_name_get_its_surrogate(spark):
    # Made-up names.
    texts = [(1, "Mr. John Smith came. Smith said hello. John left, Smithers stayed."), (2, "Smith alone is a trade.")]
    rows = replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "k").orderBy("doc_id").collect()
    given, surname = re.match(r"Mr\. (\w+) (\w+) came", rows[0].text).groups()
    assert rows[0].text == f"Mr. {given} {surname} came. {surname} said hello. {given} left, Smithers stayed."
    assert given != "John" and surname != "Smith" and rows[1].text == texts[1][1]


def test_a_very_long_address_is_replaced(spark):
    long = "x@" + ".".join(["a"] * 20_000)
    row = replace_personal_data(spark.createDataFrame([(1, f"to {long} now")], "doc_id long, text string"), "k").first()
    assert row.n_replaced == 1 and "a.a" not in row.text and row.text.startswith("to ") and row.text.endswith(" now")
