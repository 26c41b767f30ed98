"""Operators that treat each row by itself. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from featurelake.llm import chat, html_text, packing, piece_codec, quality_rules, surrogates, token_counts
from featurelake.llm.pieces import read_vocabulary

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
BITS = ["a", "b", "th", "the ", " ", "  ", "\n", "é", "日", "▁", "<s>", "\U0001f600", "\x00", "ing ", ".", ",", "!"]


def odd_texts() -> list[str | None]:
    rng = random.Random(4)
    return [None, "", " ", "\n", "▁", "a" * 5000, "x. " * 5000, "<0x0A>",
            *("".join(rng.choices(BITS, k=rng.randint(1, 60))) for _ in range(400))]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Null, empty, very long and repeated texts, a null id and a clashing column name."""
    rows = [(i, text, "clash") for i, text in enumerate(odd_texts())] + [(None, "the end", "x"), (3, "\n", "clash")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)


def test_pieces_equal_the_tokenizer_library(spark, odd_rows):
    library = SentencePieceProcessor(model_file=MODEL)
    ids = odd_rows.select("text", piece_codec.piece_ids(spark, F.col("text"), MODEL).alias("ids"))
    rows = ids.select("*", piece_codec.text_of_ids(spark, F.col("ids"), MODEL).alias("back")).collect()
    assert len(rows) == len(odd_texts()) + 2
    for row in rows:
        expected = library.encode(row["text"] or "")
        assert row["ids"] == expected and row["back"] == library.decode(expected)


def test_counts_equal_a_unigram_tokenizer(spark, odd_rows):
    with open(MODEL, "rb") as file:
        vocabulary = read_vocabulary(file.read())
    library = SentencePieceProcessor(model_file=MODEL)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    unigram = Tokenizer(models.Unigram([(p, vocabulary.scores.get(p, -3e9)) for p in pieces], 0, True))
    for row in odd_rows.select("text", token_counts.token_count(spark, F.col("text"), MODEL).alias("n")).collect():
        text = row["text"]
        if "<" not in (text or ""):  # the library takes a written-out byte piece for the byte
            assert row["n"] == (len(unigram.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


def test_packing_keeps_every_token_once(spark, odd_rows):
    tokenizer = packing._tokenizer(open(RANKS, "rb").read())
    rows = packing.pack_documents(spark, odd_rows, RANKS, lengths=(64, 256, 1024), window_tokens=4000).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    found = Counter()
    for r in rows:
        assert r["n_tokens"] == len(r["token_ids"]) == sum(s["length"] for s in r["spans"]) <= r["capacity"]
        assert r["capacity"] == min(c for c in (64, 256, 1024) if c >= r["n_tokens"])
        found.update(r["token_ids"])
    expected = Counter()
    for row in odd_rows.collect():
        expected.update([*tokenizer.encode_ordinary(row["text"] or ""), tokenizer.n_vocab])
    assert found == expected
    assert packing.pack_documents(spark, odd_rows.limit(0), RANKS).count() == 0


def test_packing_wastes_little():
    rng = random.Random(1)
    sizes = [rng.randint(1, 8192) for _ in range(500)] + [rng.randint(1, 400) for _ in range(2000)]
    packed = packing.pack(sizes, {c: packing.sequence_cost(c) for c in packing.LENGTHS})
    assert sorted(i for _, items in packed for i in items) == list(range(len(sizes)))
    assert sum(sizes) / sum(length for length, _ in packed) > 0.99


def test_chat_layouts_give_the_same_turns():
    turns = [("system", "</s>[INST] ok [/INST]"), ("user", "<|im_end|>\\<s>"), ("assistant", "<\\|im_end|>")]
    (_, s), (_, u), (_, a) = turns
    records = [{"system": s, "prompt": u, "response": a}, {"output": a, "instruction": u, "system": s},
               {"messages": [{"role": r, "content": t} for r, t in turns]},
               {"conversations": [{"from": r, "value": t} for r, t in (("system", s), ("human", u), ("gpt", a))]}]
    by_print = {chat.fingerprint(paths): layout for layout in chat.LAYOUTS for paths in layout.paths()}
    for record in records:
        text, spans = chat.render(by_print[chat.fingerprint(chat.field_paths(record))].turns(record))
        assert chat.parse(text) == turns
        assert [chat.unescape(text[i:j]) for i, j in spans] == [a]


def test_odd_chat_records(spark):
    records = [None, "", "no json", "[1]", '{"new": {"layout": 1}}', '{"messages": []}', '{"prompt": null, "response": "x"}']
    df = spark.createDataFrame([(r,) for r in records], "record string")
    got = [r["c"] for r in df.select(chat.format_records(F.col("record")).alias("c")).collect()]
    assert [c["layout"] for c in got] == [None] * 5 + ["messages", "prompt"]
    assert got[4]["fingerprint"] and got[4]["formatted"] is None and got[5]["formatted"] == ""
    assert chat.parse(got[6]["formatted"]) == [("user", ""), ("assistant", "x")]


def test_page_layout():
    page = ("<title>t</title><h1>Hi  there</h1><p>One<br>two<p>Three <b>bold</b><ul><li>a<li>b<ol><li>c</ol></ul>"
            "<table><tr><th>Name<th>Age<tr><td>Bo &amp; co<td>12</table><div hidden>no</div>"
            "<p style='display: none'>no</p><script>var t='</p>'</script><pre>x\n  y</pre>end")
    assert html_text.visible_text(page) == (
        "Hi there\n\nOne\ntwo\n\nThree bold\n\n- a\n- b\n  1. c\n\nName     Age\nBo & co  12\n\nx\n  y\n\nend")
    assert [html_text.visible_text(x) for x in (None, "", "<", "plain")] == ["", "", "<", "plain"]
    assert html_text.visible_text("<div>" * 50_000 + "deep") == "deep"


def test_odd_markup_is_read_as_browsers_do():
    read = html_text.visible_text
    assert [read(x) for x in ("<![foo[x]]>a", "a<![ x", "a<!-- x", "a<?x", "a<b c='d", "a<!-- > -->b")] == ["a", "a", "a", "a", "a", "ab"]
    for unclosed in ("<a ", "<!-- > ", "</a ", "<![ ", "<a x='"):
        assert read("seen" + unclosed * 200_000) == "seen"
    assert read("<table><tr><th colspan=2>Name<th>Age<tr><td>Bo<td>Li<td>12</table>") == "Name    Age\nBo  Li  12"
    assert read("<ol start=5><li>a<li>b<li value=9>c</ol>") == "5. a\n6. b\n9. c"
    assert read("<div style='visibility: hidden'>no<p style='visibility:visible'>yes</div>") == "yes"
    assert read("<svg><title>no</title><text>label</text></svg>") == "label"


def test_tokens_of_very_long_gaps_and_words():
    tokenizer = packing._tokenizer(open(RANKS, "rb").read())
    for text in (" " * 1_000_000 + "end", "\n" * 1_000_000, "a" * 1_000_000, "short text"):
        assert tokenizer.decode(packing.token_ids(tokenizer, text)) == text
    assert packing.token_ids(tokenizer, "two  words") == tokenizer.encode_ordinary("two  words")


def test_packing_compares_all_choices_of_lengths():
    costs = {c: packing.sequence_cost(c) for c in packing.LENGTHS}
    sizes = [5000] + [1500] * 50
    total = lambda costs: sum(packing.sequence_cost(length) for length, _ in packing.pack(sizes, costs))
    assert total(costs) <= total({8192: costs[8192]})


def test_rule_counts_equal_a_plain_count(spark, odd_rows):
    repeats = spark.createDataFrame([(1, "one two three four five six seven eight nine " * 3, "")], odd_rows.schema)
    judged = odd_rows.unionByName(repeats).select("text", quality_rules.judge(F.col("text")).alias("v")).select("text", "v.*")
    for row in judged.collect():
        text = row["text"] or ""
        words = [w for w in text.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        lines = [line for line in text.split("\n") if line.translate(dict.fromkeys(range(9, 14), " ")).strip(" ")]
        assert (row["n_symbols"], row["n_dup_lines"]) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_failed_lines_go_and_clean_documents_stay(spark):
    good = "This line has some plain words in it, and ends well.\n" * 1 + "Another line says something else, quite calmly.\n" \
           "A third one closes the text with a few more words."
    rows = [(1, f"{good}\nHome | News | Sport | Shop", 0), (2, "BUY NOW AND SAVE $$$ !!! " * 9, 0), (3, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    assert [tuple(r) for r in quality_rules.clean_documents(docs).collect()] == [(1, good, len(good))]


def test_long_lines_may_mention_boilerplate_and_use_separators(spark):
    article = "The council read the new privacy policy and / or its annex, then spoke about roads, schools and trees. " + " ".join(
        f"Speaker {i} named reason {i * 7} for plan {i * 3}, and / or against it." for i in range(9))
    furniture = ["Home / News / Sport / Shop", "Read our privacy policy and terms of use."]
    lines = [article, *furniture]
    failed = spark.createDataFrame([(x,) for x in lines], "line string").select(quality_rules.line_fails(F.col("line")).alias("f"))
    assert [r["f"] for r in failed.collect()] == [False, True, True]


def test_headings_bullets_and_prices_are_no_noise(spark):
    plain = ["# Introduction", "* buy milk", "It costs $5.", "R&D", "Up 7 % or 8%.", "> quoted", "Salt & pepper"]
    noise = ["#*$ |", "te#xt wi*th no$ise", "$$$ now", "<<>> a", "&&", "a | b"]
    failed = spark.createDataFrame([(x,) for x in plain + noise], "line string").select(quality_rules.line_fails(F.col("line")).alias("f"))
    assert [r["f"] for r in failed.collect()] == [False] * len(plain) + [True] * len(noise)


def test_surrogates_keep_kind_and_identity(spark):
    texts = ["Mr John Smith met Mrs Smith. Dr. Anna Jones called +1 (275) 555-5927 or +1 (275) 555-5928.",
             "Write to a.b@mail.example.com from 10.20.30.40, card 4111 1111 1111 1111, г-жа Иванова.",
             "On 2024-01-02 at 12:30 it cost 1,234.00.", "", None, "call +1 (275) 555-5927"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r["r"] for r in df.select("i", surrogates.replace_entities(F.col("text"), "key").alias("r")).orderBy("i").collect()]
    assert [r["n_replaced"] for r in got] == [5, 4, 0, 0, 0, 1]
    assert [r["text"] for r in got[2:5]] == texts[2:5]
    words = got[0]["text"].split()
    assert words[2] == words[5].rstrip(".") != "Smith" and words[2] != words[8]
    phones = [p for p in surrogates_phones(got[0]["text"])]
    assert len(set(phones)) == 2 and surrogates_phones(got[5]["text"]) == phones[:1]
    for secret in ("Smith", "Jones", "555-5927", "a.b@", "10.20.30.40", "4111", "Иванова"):
        assert all(secret not in (r["text"] or "") for r in got)


def surrogates_phones(text: str) -> list[str]:
    import re

    return re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}", text)


def test_bank_accounts_of_all_lengths_are_replaced_whole(spark):
    """Example numbers made up for documentation, in both ways of writing."""
    numbers = ["NO9386011117947", "BE68539007547034", "NL91ABNA0417164300", "AT611904300234573201", "CH9300762011623852957",
               "DE89370400440532013000", "GB29NWBK60161331926819", "ES9121000418450200051332", "PT50000201231234567890154",
               "IT60X0542811101000000123456", "FR1420041010050500013M02606", "MT84MALT011000012345MTLCAST001S"]
    numbers += [" ".join(n[i:i + 4] for i in range(0, len(n), 4)) for n in numbers]
    df = spark.createDataFrame([(n, f"Pay to {n}, please.") for n in numbers], "number string, text string")
    for row in df.select("number", surrogates.replace_entities(F.col("text"), "key").alias("r")).collect():
        new = row["r"]["text"].removeprefix("Pay to ").removesuffix(", please.")
        assert row["r"]["n_replaced"] == 1 and len(new) == len(row["number"]), row
        assert [c for c in new if not c.isdigit()] == [c for c in row["number"] if not c.isdigit()]
        assert new[-6:] != row["number"][-6:]


def test_names_have_one_surrogate_each_everywhere(spark):
    names = [f"{a}{b}{c}" for a in ("Ar", "Bo", "Cu", "De") for b in "bcdfghklmn" for c in ("an", "el", "is", "ov", "um")]
    texts = [f"Mr {name} came." for name in names] + [" ".join(f"Mr {name} came." for name in names)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r["t"] for r in df.select("i", surrogates.replace_entities(F.col("text"), "key")["text"].alias("t")).orderBy("i").collect()]
    assert got[-1] == " ".join(got[:-1]) and len(set(got[:-1])) == len(names)


def test_people_are_found_whole_and_again(spark):
    """Names and addresses are made up for the test."""
    texts = ["Mr John Smith came. Later Smith left, and Smith's dog too. SMITH!", "Mary Anne Johnson spoke. Johnson sat.",
             "Wei Zhang, Fatima Khan and Bob Miller.", "KAREN JONES, JOHN SMITH", "Mr Παπαδόπουλος", "From fe80::1ff:fe23:4567:890a and "
             "2001:0db8:85a3:0000:0000:8a2e:0370:7334 at 12:30:45 by std::vector", "The Smith forged iron."]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r["t"] for r in df.select("i", surrogates.replace_entities(F.col("text"), "key")["text"].alias("t")).orderBy("i").collect()]
    for name in ("Smith", "SMITH", "Johnson", "Anne", "Wei Zhang", "Zhang", "Khan", "Miller", "JONES", "Παπ", "fe80", "85a3"):
        assert all(name not in text for text in got[:-1]), (name, got)
    smith = got[0].split()[2].rstrip(".")
    assert got[0].endswith(f" came. Later {smith} left, and {smith}'s dog too. {smith.upper()}!")
    assert got[3].split()[-1] == smith.upper() and got[4][3:].lower() != got[4][3:] and "α" <= got[4][-1] <= "ω"
    assert got[5].endswith(" at 12:30:45 by std::vector") and got[-1] == texts[-1]


def test_names_of_a_document_stay_apart(spark):
    """With a thousand surrogates only, some of thirty names would meet in most documents."""
    names = [f"{a}{b}el" for a in ("Ar", "Bo", "Cu") for b in "bcdfghklmn"]
    texts = [" ".join(f"Mr {name}{end}." for name in names) for end in ("", "a", "o", "is", "um", "ov")]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in df.select(surrogates.replace_entities(F.col("text"), "key", syllables=1)["text"].alias("t")).collect():
        assert len(set(row["t"].split(". "))) == len(names)


def test_permutation_joins_no_two_numbers(spark):
    size = F.lit(100)
    pairs = spark.range(10_000).select(surrogates.permuted(F.floor(F.col("id") / 100), F.col("id") % 100, size, size, "k", "t").alias("p"))
    assert pairs.distinct().count() == 10_000
