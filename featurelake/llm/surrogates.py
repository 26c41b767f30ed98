"""Personal data replaced by keyed surrogates, with Spark's own functions only.

Each detected entity gets a replacement of its own kind: a phone number stays a
phone number, a woman's name a woman's name, Cyrillic stays Cyrillic. The same
entity has the same surrogate in every document under one key.

* Digits (phones, cards, accounts, addresses of machines) go through a keyed
  permutation of all numbers of that length, so two numbers can never meet in
  one surrogate, however many there are.
* Mail addresses and secrets carry 80 bits or more of a keyed hash.
* Names are built from syllables that a keyed hash chooses among 10**15 ways.
  Known first names keep their gender, and all keep script and capitals. Should
  two names of a document still meet in one surrogate, or a surrogate be another
  name in it, the document's names are chosen anew until none do.

People are found by a title or a first name. Each word of a name found so is
replaced wherever the document has it again.

A row is handled by itself: no shuffle, and nothing to lose with an executor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurelake.llm.expressions import let

MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sir", "г-н", "господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Señorita", "г-жа", "госпожа")
OPEN_TITLES = ("Dr", "Prof")
MALE_NAMES = (
    "James", "John", "Robert", "Michael", "David", "William", "Thomas", "Peter", "Richard", "Joseph", "Charles", "Daniel",
    "Matthew", "Anthony", "Steven", "Paul", "Andrew", "George", "Kevin", "Brian", "Edward", "Bob", "Jim", "Tom", "Mike",
    "Hans", "Karl", "Jürgen", "Klaus", "Wolfgang", "Stefan", "Pierre", "Jean", "Luc", "Jacques", "Carlos", "Juan", "José",
    "Pablo", "Luis", "Miguel", "Giovanni", "Marco", "Wei", "Ming", "Hiroshi", "Kenji", "Ahmed", "Mohammed", "Muhammad",
    "Omar", "Ali", "Hassan", "Raj", "Arjun", "Иван", "Пётр", "Сергей", "Алексей", "Дмитрий", "Николай")
FEMALE_NAMES = (
    "Mary", "Anna", "Linda", "Susan", "Sarah", "Emma", "Alice", "Laura", "Patricia", "Jennifer", "Elizabeth", "Barbara",
    "Karen", "Nancy", "Lisa", "Margaret", "Sandra", "Emily", "Julia", "Jane", "Helen", "Greta", "Heike", "Ursula", "Sabine",
    "Claire", "Sophie", "Camille", "Carmen", "Lucía", "Elena", "Marta", "Giulia", "Mei", "Yuki", "Fatima", "Aisha", "Leila",
    "Priya", "Ольга", "Ирина", "Наталья", "Мария", "Татьяна", "Елена")
#: Letters that begin, carry and end a syllable of a surrogate name: a thousand syllables in each script.
SYLLABLES = {"latin": ("bcdfghjklmnprstvwyzx", "aeiou", "lmnrstkdbg"), "cyrillic": ("бвгджзклмнпрстфхцчшщ", "аеиоу", "лмнрсткдбг"),
             "greek": ("βγδζθκλμνξπρστφχψβγδ", "αεηιο", "λμνρστκδβγ")}
N_SYLLABLES = 5
TURNS = 8  # choices of a document's surrogate names, if some of them meet

_WORD = r"\p{Lu}[\p{L}'’-]*\p{L}(?<!['’]s)"
_TITLE = f"(?:{'|'.join(MALE_TITLES + FEMALE_TITLES + OPEN_TITLES)})\\.? "
#: First names by their initial, so that most words are ruled out by one letter.
_FIRST_NAME = "(?:" + "|".join(
    f"{initial}(?iu:{'|'.join(name[1:] for name in MALE_NAMES + FEMALE_NAMES if name[0] == initial)})"
    for initial in sorted({name[0] for name in MALE_NAMES + FEMALE_NAMES})) + ")"
_GROUPS = r"\p{XDigit}{1,4}(?::\p{XDigit}{1,4})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What each kind of entity looks like; on the same start the first one wins.
#: Each begins with a test of one character, which rules out most places.
PATTERNS = {
    "secret": r"(?<=[=: \"'])(?<=[=:] ?[\"']?)(?<=(?:token|secret|password|passwd|api[_-]?key) ?[=:] ?[\"']?)"
              r"[\p{Alnum}+/_-]{8,}+|(?=\p{XDigit})(?<!\p{Alnum})(?=\d{0,40}[a-fA-F])\p{XDigit}{32,}+(?!\p{Alnum})",
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "machine": rf"(?=\d)(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)|"
               rf"(?=[0-9A-Fa-f:])(?<![\p{{Alnum}}:.])(?=\p{{XDigit}}{{0,4}}:)(?=[\p{{XDigit}}:]{{0,38}}\d)"
               rf"(?:{_GROUPS}{{7}}|(?:{_GROUPS}{{0,5}})?::(?:{_GROUPS}{{0,5}})?)(?![\p{{Alnum}}:])",
    "phone": r"(?=[\d+(])(?<![\p{Alnum}+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}|"
             r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}(?<dot>[.-])\d{3}\k<dot>\d{4})(?!\p{Alnum})",
    "account": r"(?=[\dA-Z])(?<!\p{Alnum})(?:\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{12,19}|"
               r"\d{3}-\d{2}-\d{4}|[A-Z]{2}\d{2}(?:(?: ?[A-Z0-9]{4}){3,7}(?:[A-Z0-9]{1,3}| (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?|"
               r"(?: ?[A-Z0-9]{4}){2} ?[A-Z0-9]{3}))(?!\p{Alnum})",
    "person": rf"(?=[\p{{Lu}}г])(?<!\p{{L}})(?:{_TITLE}{_WORD}(?: {_WORD}){{0,2}}|"
              rf"{_FIRST_NAME}(?: {_WORD}){{1,2}})(?!\p{{L}})",
}
PATTERNS["secret"] = f"(?iu:{PATTERNS['secret']})"
ENTITY = "|".join(PATTERNS.values())
ROUNDS = 8


def _number(key: str, *parts: Column) -> Column:
    """A keyed hash of some values as a number below 2**60."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """A pair of numbers below the given sizes, sent to another such pair by a
    keyed one-to-one mapping: in turns, each half is shifted by a hash of the
    other, which can be undone and so never joins two pairs."""
    def shifted(halves: Column, turn: Column) -> Column:
        by = lambda other, size: _number(key, F.lit(kind), size.cast("string"), turn.cast("string"), other.cast("string")) % size
        return F.when(turn % 2 == 0, F.struct(
            ((halves["left"] + by(halves["right"], left_size)) % left_size).alias("left"), halves["right"].alias("right"))
        ).otherwise(F.struct(
            halves["left"].alias("left"), ((halves["right"] + by(halves["left"], right_size)) % right_size).alias("right")))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, shifted)


def _other_digits(text: Column, key: str, kind: str) -> Column:
    """``text`` with its digits replaced by as many others, all else in place."""
    digits = F.regexp_replace(text, r"\D", "")

    def replaced(digits: Column) -> Column:
        half = F.floor(F.length(digits) / 2).cast("int")
        rest = F.length(digits) - half
        power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
        pair = permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest),
                        power(half), power(rest), key, kind)
        return let(let(pair, lambda x: F.concat(F.lpad(x["left"].cast("string"), half, "0"),
                                                F.lpad(x["right"].cast("string"), rest, "0"))), poured)

    def poured(new: Column) -> Column:
        step = lambda done, char: F.when(char.rlike(r"^\d$"), F.struct(
            F.concat(done["text"], F.substring(new, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(done["text"], char).alias("text"), done["next"].alias("next")))
        return F.aggregate(F.split(text, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), step)["text"]

    return let(digits, replaced)


def _other_machine(address: Column, key: str) -> Column:
    """An address of the same length of number. Long ones are taken from the
    range that is set aside for documentation."""
    digest = F.sha2(F.concat(F.lit(f"{key}\x1fmachine\x1f"), F.lower(address)), 256)
    groups = let(digest, lambda x: F.concat_ws(":", F.lit("2001:db8"), *[F.substring(x, 4 * i + 1, 4) for i in range(6)]))
    return F.when(F.contains(address, F.lit(":")), groups).otherwise(_other_short_machine(address, key))


def _other_short_machine(address: Column, key: str) -> Column:
    parts = F.transform(F.split(address, r"\."), lambda x: x.cast("int"))
    size = F.lit(65536)
    return let(parts, lambda p: let(
        permuted(p[0] * 256 + p[1], p[2] * 256 + p[3], size, size, key, "machine"),
        lambda x: F.concat_ws(".", *[F.floor(x[half] / 256).cast("string") if high else (x[half] % 256).cast("string")
                                     for half in ("left", "right") for high in (True, False)])))


def _other_phone(phone: Column, key: str) -> Column:
    country = F.regexp_extract(phone, r"^(?:\+\d{1,3}(?=[ .(-]))?", 0)
    return F.concat(country, _other_digits(F.substring(phone, F.length(country) + 1, F.length(phone)), key, "phone"))


def _other_mail(mail: Column, key: str) -> Column:
    low = F.lower(mail)
    hashed = lambda kind, value, n: F.substring(F.sha2(F.concat(F.lit(f"{key}\x1f{kind}\x1f"), value), 256), 1, n)
    return F.concat(F.lit("user."), hashed("mail", low, 20), F.lit("@"),
                    hashed("domain", F.substring_index(low, "@", -1), 8), F.lit(".example.com"))


def _other_secret(secret: Column, key: str) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{key}\x1fsecret\x1f"), secret), 256)
    return F.substring(F.repeat(digest, F.ceil(F.length(secret) / 64).cast("int")), F.lit(1), F.greatest(F.length(secret), F.lit(20)))


def _listed(values: tuple[str, ...]) -> Column:
    return F.array(*map(F.lit, values))


def _name_words(person: Column) -> Column:
    """The words of a name after its title."""
    return F.split(F.regexp_replace(person, f"^{_TITLE}", ""), " ")


def _other_person(person: Column, other: Callable[[Column], Column]) -> Column:
    """The title stays; each word after it gets its own surrogate."""
    return F.concat(F.regexp_extract(person, f"^(?:{_TITLE})?", 0), F.array_join(F.transform(_name_words(person), other), " "))


def _other_name(word: Column, key: str, turn: Column, syllables: int) -> Column:
    """The surrogate of one word of a name. In the first turn it depends on
    nothing but the word, so it is the same in every document. Capitals make no
    other name, but are kept."""
    cyrillic, greek, low = word.rlike(r"\p{IsCyrillic}"), word.rlike(r"\p{IsGreek}"), F.lower(word)

    def listed(names: tuple[str, ...], number: Column) -> Column:
        latin = tuple(name for name in names if name[0] < "\u0400")
        other = tuple(name for name in names if name not in latin)
        pick = lambda names: _listed(names)[(number % len(names)).cast("int")]
        return F.concat(F.when(cyrillic, pick(other)).otherwise(pick(latin)), F.lit("-"))

    def syllable(part: Column) -> Column:
        places = (part % 20 + 1, F.floor(part / 20) % 5 + 1, F.floor(part / 100) + 1)
        letters = zip(SYLLABLES["latin"], SYLLABLES["cyrillic"], SYLLABLES["greek"], places)
        return F.concat(*[F.substring(F.when(cyrillic, F.lit(c)).when(greek, F.lit(g)).otherwise(F.lit(x)), place.cast("int"), F.lit(1))
                          for x, c, g, place in letters])

    def built(number: Column) -> Column:
        digits = F.lpad((number % 1000**syllables).cast("string"), 3 * syllables, "0")
        parts = F.transform(F.sequence(F.lit(0), F.lit(syllables - 1)), lambda i: F.substring(digits, 3 * i + 1, F.lit(3)).cast("int"))
        name = F.initcap(F.array_join(F.transform(parts, syllable), ""))
        among = lambda names: low.isin(*[name.lower() for name in names])
        return (F.when(among(FEMALE_NAMES), F.concat(listed(FEMALE_NAMES, number), name))
                .when(among(MALE_NAMES), F.concat(listed(MALE_NAMES, number), name))
                .when(cyrillic, F.concat(name, F.when(low.rlike("[ая]$"), "ова").otherwise("ов"))).otherwise(name))

    number = _number(key, F.lit("name"), low, F.when(turn > 0, turn.cast("string")))
    return let(let(number, built), lambda name: F.when(word == F.upper(word), F.upper(name)).otherwise(name))


def _turn_without_collision(names: Column, other: Callable[[Column, Column], Column]) -> Column:
    """The first turn in which no two of a document's names share a surrogate
    and none gets a surrogate that is itself one of the names."""
    def apart(turn: Column) -> Column:
        low = F.array_distinct(F.transform(names, F.lower))
        return let(F.transform(low, lambda name: F.lower(other(name, turn))), lambda new:
                   (F.size(F.array_distinct(new)) == F.size(low)) & ~F.arrays_overlap(new, low))

    later = F.filter(F.sequence(F.lit(1), F.lit(TURNS - 1)), apart)
    return F.when(apart(F.lit(0)), 0).otherwise(F.coalesce(F.get(later, F.lit(0)), F.lit(0)))


def _is(kind: str, entity: Column) -> Column:
    return entity.rlike(f"^(?:{PATTERNS[kind]})$")


def replace_entities(text: Column, key: str, syllables: int = N_SYLLABLES) -> Column:
    """Struct of ``text`` with surrogates in place of personal data and
    ``n_replaced``, the number of places. Text without any, empty text and null
    come back as they are, with 0. Another ``key`` gives other surrogates; keep
    it secret, since with it the numbers can be turned back."""
    other_name = lambda word, turn: _other_name(word, key, turn, syllables)

    def surrogate(entity: Column, names: Column, turn: Column) -> Column:
        other = lambda word: other_name(word, turn)
        return (F.when(F.array_contains(names, entity), other(entity))
                .when(_is("person", entity), _other_person(entity, other)).when(_is("mail", entity), _other_mail(entity, key))
                .when(_is("machine", entity), _other_machine(entity, key))
                .when(_is("phone", entity), _other_phone(entity, key))
                .when(_is("account", entity), _other_digits(entity, key, "account"))
                .otherwise(_other_secret(entity, key)))

    def rebuilt(found: Column, pattern: Column, names: Column, turn: Column) -> Column:
        new = F.transform(found, lambda entity: surrogate(entity, names, turn))
        between = F.split(text, pattern)
        joined = let(new, lambda new: F.array_join(F.flatten(F.transform(
            between, lambda part, i: F.array(part, F.coalesce(F.get(new, i), F.lit(""))))), ""))
        return F.struct(joined.alias("text"), F.size(found).alias("n_replaced"))

    def replaced(names: Column) -> Column:
        """Names are also replaced where one of their words stands alone."""
        again = F.concat(F.lit(ENTITY + r"|(?=\p{Lu})(?<!\p{L})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))
        some = F.size(names) > 0
        return let(F.when(some, again).otherwise(ENTITY), lambda pattern: let(
            F.when(some, _turn_without_collision(names, other_name)).otherwise(0), lambda turn: let(
                F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: rebuilt(found, pattern, names, turn))))

    people = F.regexp_extract_all(text, F.lit(PATTERNS["person"]), F.lit(0))
    words = F.flatten(F.transform(people, _name_words))
    spellings = F.flatten(F.transform(words, lambda word: F.array(word, F.upper(word), F.initcap(F.lower(word)))))
    return F.when(text.rlike(ENTITY), let(F.array_distinct(spellings), replaced)).otherwise(
        F.struct(text.alias("text"), F.lit(0).alias("n_replaced")))
