"""Replacing personal data by surrogates that keep texts natural.

Every entity gets a made-up value of its own kind, derived from a secret key: digits take
the place of digits and letters of letters, in the format in which the text writes them,
and a name is replaced by one of the same gender and script.  An entity has the same
surrogate wherever it appears, so texts still refer to the same person.  Surrogates of all
entities are checked against each other and against the real values; whatever collides is
drawn again until all are distinct.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import os
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import corpus_table
from marquee.session import materialize

# Where jobs that are given no key look for one.
KEY_VARIABLE = "SURROGATE_KEY"
# Titles that announce a name, by the gender they tell, and Chinese ones, which follow it.
TITLES = {
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία"],
    "any": ["Dr", "Prof"],
}
TITLES_BEHIND = {"先生": "male", "女士": "female", "小姐": "female", "教授": "any", "博士": "any", "医生": "any"}
# Given names from which surrogates are drawn, by script.
GIVEN_NAMES = {
    ("latin", "male"): ["Adam", "Daniel", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Paul", "Simon"],
    ("latin", "female"): ["Alice", "Clara", "Elena", "Emma", "Julia", "Laura", "Maria", "Nora", "Sofia", "Vera"],
    ("latin", "any"): ["Alex", "Charlie", "Kim", "Robin", "Sascha"],
    ("cyrillic", "male"): ["Андрей", "Иван", "Максим", "Павел", "Сергей"],
    ("cyrillic", "female"): ["Анна", "Вера", "Ирина", "Мария", "Ольга"],
    ("cyrillic", "any"): ["Саша", "Женя"],
    ("greek", "male"): ["Αλέξανδρος", "Γιώργος", "Δημήτρης", "Κώστας", "Νίκος"],
    ("greek", "female"): ["Άννα", "Ελένη", "Κατερίνα", "Μαρία", "Σοφία"],
    ("greek", "any"): ["Αλέξης", "Φώτης"],
}
# Further given names that tell a person where no title does; none is an everyday word.
COMMON_NAMES = {
    "male": """
        Ahmed Ali Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher David Diego Dieter Donald Edward
        Enrique Eric Fernando François Friedrich Gary George Giovanni Günter Hans Heinrich Henry Ivan Jacques James
        Jason Javier Jean Jeffrey Johann John Jorge Joseph José Joshua Juan Jürgen Kenneth Kevin Klaus Louis Luis
        Manuel Matthew Michael Michel Miguel Mohammed Nicholas Nicolas Omar Pablo Patrick Pedro Peter Philippe Pierre
        Richard Robert Ronald Ryan Samuel Scott Stefan Stephen Steven Thomas Timothy Wilhelm William Wolfgang
        Александр Алексей Владимир Дмитрий Михаил Николай Γιάννης Παναγιώτης""".split(),
    "female": """
        Amanda Amy Angela Anna Barbara Betty Brigitte Carmen Carol Catherine Christine Claudia Cynthia Deborah Donna
        Dorothy Elisabeth Elizabeth Emily Fatima Françoise Gabriele Helen Ingrid Isabel Jennifer Jessica Karen Kimberly
        Linda Lisa Lucía Margaret Marie María Mary Melissa Michelle Monique Nancy Nathalie Nicole Pamela Patricia
        Petra Rachel Rebecca Renate Ruth Sandra Sarah Sharon Stephanie Susan Sylvie Ursula Véronique
        Екатерина Елена Наталья Татьяна Βασιλική Γεωργία""".split(),
}
# What made-up family names consist of, by script; the Chinese ones are whole names.
FAMILY_PARTS = {
    "latin": ["bar", "dal", "fen", "gor", "hal", "kel", "lin", "mar", "nor", "pel", "ros", "sel", "tor", "ven", "wil"],
    "cyrillic": ["бар", "вол", "гор", "дал", "зим", "кор", "лес", "мар", "нов", "пол", "рос", "сел", "тур"],
    "greek": ["βαρ", "γαλ", "δημ", "θεο", "καρ", "λαμ", "μαν", "νικ", "παπ", "ραλ", "σταμ", "φιλ"],
    "han": list("王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗高郑梁谢宋唐许韩冯邓曹彭曾肖田董潘袁蔡蒋余于杜叶程魏苏吕丁任卢姚沈钟姜崔谭陆范汪廖"),
}
# Characters of made-up Chinese given names.
HAN_GIVEN = {
    "male": "伟强磊军勇杰涛明超刚平辉鹏华飞斌波宇浩凯健俊帆龙",
    "female": "芳娜敏静丽艳娟霞秀燕玲桂丹萍红玉兰洁梅琳雪慧莹婷",
    "any": "文安晨春佳乐宁清瑞思天新欣一雨元云泽子嘉",
}
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}
_KNOWN = {name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names if gender != "any"} | {
    name: gender for gender, names in COMMON_NAMES.items() for name in names}
_NAME = r"(?:[DLO]['’])?[^\W\d_a-zа-яß-öø-ÿά-ώ][^\W\d_]+(?:-[^\W\d_]+)?"
# Length of account numbers (IBAN) by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})\d\d(?:[ \xa0-]?[0-9A-Z]){{{length - 4}}}"
                 for length, countries in IBAN_LENGTHS.items())
_COUNTRY_CODE = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# What may stand between two digits of a phone number.
_GAP = r"[ \xa0./()-]{0,3}"
# With a country code: countries whose numbers have one length, the usual three groups, any other grouping.
_INTERNATIONAL = (rf"\+(?:[17](?:{_GAP}\d){{10}}|3[34](?:{_GAP}\(0\))?(?:{_GAP}\d){{9}})(?!\d)"
                  r"|\+[2-689]\d{1,2}[ .-]?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![ .-]?\d)"
                  rf"|\+[2-689]\d(?:{_GAP}\d){{6,13}}(?!\d)")
# US social security numbers; these areas, groups and serial numbers are never given out.
_SOCIAL, _SOCIAL_SPACED, _SOCIAL_DASHED = (
    rf"(?!000|666|9)\d{{3}}{gap}(?!00)\d\d{gap}(?!0000)\d{{4}}" for gap in ("", " ", "-"))
# First digits and lengths of payment cards.
_CARD = re.compile(r"4(?:\d{12}|\d{15}|\d{18})|(?:5[1-5]|2[2-7])\d{14}|3[47]\d{13}|3(?:0[0-5]|[689]\d)\d{11}"
                   r"|35\d{14,17}|(?:5[06-8]|6\d)\d{11,17}")
_PATTERNS = [
    ("email", re.compile(r"(?<![\w.+-])[\w+-][\w.+-]*@[\w-]+(?:\.[\w-]+)+")),
    ("secret", re.compile(r"\bAKIA[0-9A-Z]{16}\b|\b(?=[0-9a-f]*[0-9])(?=[0-9a-f]*[a-f])[0-9a-f]{32,}\b")),
    ("secret", re.compile(r"\b(?i:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?([^\s\"',;]{6,})")),
    ("address", re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)")),
    ("address6", re.compile(r"(?<![\w:.])(?=[\da-fA-F:]*\d)(?:[\da-fA-F]{1,4}:|:(?=:))[\da-fA-F:]*:"
                            r"[\da-fA-F]{0,4}(?![\w:])")),
    ("social", re.compile(rf"(?<![\w.-])(?:{_SOCIAL_SPACED}|{_SOCIAL_DASHED})(?![\w-])")),
    ("social", re.compile(r"\b(?i:ssn|social security (?:number|no\.?))(?: is)?[\s:#=]{1,3}"
                          rf"({_SOCIAL})(?!\w)")),
    ("iban", re.compile(rf"\b(?=[A-Z][A-Z]\d\d)(?:{_IBAN})\b")),
    ("phone", re.compile(rf"(?<![\w+])(?:{_INTERNATIONAL})")),
    ("card", re.compile(r"(?<![\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,4}(?:[ -]\d{1,3})?)(?![\d-])")),
    ("phone", re.compile(r"(?<![\w(+.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\w-])")),
    # National numbers in pairs or in one piece; without the leading zero they could be any number.
    ("phone", re.compile(r"0(?<![\w+.-]0)[1-9](?:(?:[ \xa0.-]?\d\d){4}|\d{9,10})(?![\w-])")),
]
_TITLE = rf"(?:{'|'.join(_GENDER)})\b\.?"
_TITLED = re.compile(rf"\b({_TITLE}(?: {_TITLE})*) ({_NAME})(?: ({_NAME}))?")
_TWO_NAMES = re.compile(rf"\b({_NAME})(?=(?: [^\W\d_]\.)* ({_NAME}))")
# One of the family names is also the second half of "thanks".
_HAN_TITLED = re.compile(rf"(?<![感多致])([{''.join(FAMILY_PARTS['han'])}])([一-鿿]{{0,2}}?)({'|'.join(TITLES_BEHIND)})")
# What follows a given name in the names of places and institutions.
_PLACE_WORDS = frozenset("""
    Airport Avenue Bay Beach Bridge Church City College County Cross Day Foundation Hall Hospital House Island Lake
    Museum Park Place Prize River Road School Square Station Street Theatre Tower University Valley""".split())
# Words that begin sentences.  Where one is also a name, only a title tells the two apart.
_SENTENCE_WORDS = frozenset("""
    A An And Are As At But By Can Do For From Had Has He Her His How If In Is It Its My No Not Of On Or Our She So
    That The Their Then There These They This To Was We What When Where Who Why With You Your
    Aber Als Am Auch Auf Aus Bei Das Dem Den Der Des Die Ein Eine Er Es Ich Ihr Im Ist Mit Nach Sie Und Von Wir Zu
    Au Aux Ce Ces Cette Dans De Du Elle En Et Il Ils Je La Le Les Mais Nous On Ou Où Par Pour Sur Un Une Vous
    Al Como Con El Ella Los Las Lo Para Pero Por Que Se Si Su Una Yo Y
    А Был В Вы Для Его Если И Из Как Мы На Не Но Он Она Они От По С Так То У Что Это Я
""".split())
_MAY_HOLD = re.compile(r"[\d@=:]|AKIA")


def _script(word: str) -> str:
    for script, first, last in (("cyrillic", "Ѐ", "ӿ"), ("greek", "Ͱ", "Ͽ"), ("han", "一", "鿿")):
        if any(first <= letter <= last for letter in word):
            return script
    return "other" if any(letter > "ɏ" and letter.isalpha() for letter in word) else "latin"


def _people(text: str) -> list[tuple[tuple[int, int] | None, tuple[int, int], str]]:
    """Places of the given and family names that a title or a common given name tells, with the gender."""
    people = []
    for match in _TITLED.finditer(text):
        genders = [_GENDER[title.rstrip(".")] for title in match.group(1).split(" ")]
        gender = next((gender for gender in genders if gender != "any"), "any")
        start, end = match.span(2)
        if match.group(3):
            people.append(((start, end), match.span(3), gender))
        elif _script(match.group(2)) == "han" and end - start < 4:
            people.append(((start + 1, end), (start, start + 1), gender))
        else:
            people.append((None, (start, end), gender))
    for match in _TWO_NAMES.finditer(text):
        gender = _KNOWN.get(match.group(1).split("-")[0].title())
        if gender and match.group(2).title() not in _SENTENCE_WORDS | _PLACE_WORDS:
            people.append((match.span(1), match.span(2), gender))
    if not text.isascii():
        for match in _HAN_TITLED.finditer(text):
            people.append((match.span(2) if match.group(2) else None, match.span(1), TITLES_BEHIND[match.group(3)]))
    return sorted(people, key=lambda person: person[1])


def _find_names(text: str) -> list[tuple[int, int, str, str]]:
    """Names of people and all other mentions of them, as ``find_entities`` gives them."""
    people = _people(text)
    if not people:
        return []
    # "Dr" tells no gender, but another title of the same given name may.
    told = {text[slice(*given)].title(): gender for given, _, gender in people if given and gender != "any"}
    named, chinese = {}, {}
    for given, family, gender in people:
        value = text[slice(*family)].title()
        entities = [(family, f"family {_script(value)}", value)]
        if given:
            value = text[slice(*given)].title()
            gender = told.get(value, gender) if gender == "any" else gender
            entities.insert(0, (given, f"given {_script(value)} {gender}", value))
        for place, kind, value in entities:
            named.setdefault(place, (kind, value))
        if given and given[0] == family[1]:
            chinese[text[family[0]:given[1]]] = entities
    # Chinese has no spaces, so a whole name counts wherever it stands.
    for name, ((_, *given), (_, *family)) in chinese.items():
        for match in re.finditer(name, text):
            named.setdefault((match.start(), match.start() + 1), tuple(family))
            named.setdefault((match.start() + 1, match.end()), tuple(given))

    # A name alone means whom the text named in full or by title last, or first if nobody before.
    kinds = {value: kind for kind, value in reversed(named.values())}
    single = [value for value in kinds if value not in _SENTENCE_WORDS and _script(value) != "han"]
    words = "|".join(map(re.escape, sorted(single, key=len, reverse=True)))
    alone = [match.span() for match in re.finditer(rf"\b(?:{words})\b", text, re.IGNORECASE)
             if not match.group()[0].islower() and match.group().title() in kinds] if words else []
    found, last = [], 0
    for start, end in sorted({*named, *alone}, key=lambda place: (place[0], place not in named)):
        if start < last:
            continue
        kind, value = named.get((start, end)) or (None, text[start:end].title())
        if kind:
            kinds[value] = kind
        found.append((start, end, kinds[value], value))
        last = end
    return found


def _canonical(kind: str, mention: str) -> str | None:
    """The same value for every way of writing an entity; None if it only looks like one."""
    if kind == "email":
        return mention.lower()
    if kind == "phone":
        return re.sub(rf"^(?:{_COUNTRY_CODE})?0?", "", re.sub(r"[^\d+]", "", mention))
    if kind == "address6":
        try:
            address = ipaddress.IPv6Address(mention)
        except ValueError:
            return None
        return None if address.is_loopback or address.is_unspecified else str(address)
    if kind in ("card", "iban", "social"):
        mention = re.sub(r"[\W_]", "", mention)
        return None if kind == "card" and not (_CARD.fullmatch(mention) and _checked(mention)) else mention
    return mention


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and canonical value of each entity, in order and without overlaps.

    Numbers are canonical without their separators, phone numbers also without country code
    and leading zero, and e-mail addresses in lower case, so one entity is recognised in
    every way of writing it.  Long numbers are cards only if an issuer's first digits and the
    check digit are right.  Names are found beside a title, and where a common given name
    precedes another name; of two names the last is the family name, as is one after a title
    alone.  Wherever else the text has these names as words of their own, they are the same entities.
    """
    found, taken = [], bytearray(len(text))
    if _MAY_HOLD.search(text):
        for kind, pattern in _PATTERNS:
            for match in pattern.finditer(text):
                place = match.span(pattern.groups)
                if any(taken[slice(*place)]):
                    continue
                # Also what is no entity: parts of an order number are no phone number.
                taken[slice(*place)] = b"\1" * (place[1] - place[0])
                if (value := _canonical(kind, text[slice(*place)])) is not None:
                    found.append((*place, kind, value))
    return sorted(found + [name for name in _find_names(text) if not any(taken[name[0]:name[1]])])


def _stream(key: bytes, *parts: object) -> Iterator[int]:
    """An endless supply of numbers that depend on the key and the parts alone."""
    block = 0
    while True:
        message = "\0".join(map(str, (*parts, block))).encode()
        digest = hmac.new(key, message, hashlib.sha256).digest()
        yield from (int.from_bytes(digest[n:n + 4], "big") for n in range(0, 32, 4))
        block += 1


def _checked(digits: str) -> bool:
    """Whether a card number's last digit is its Luhn check digit."""
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(n // 10 + n % 10 for n in doubled) % 10 == 0


def _iban_rest(value: str) -> int:
    """What an account number leaves when divided by 97: 1 if its check digits are right."""
    return int("".join(str(int(letter, 36)) for letter in value[4:] + value[:4])) % 97


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The made-up value that stands for an entity; later attempts give other values."""
    draw = _stream(key, kind, value, attempt)
    if kind.startswith(("given", "family")):
        script, gender = (*kind.split(" "), "any")[1:3]
        parts = FAMILY_PARTS.get(script)
        if script == "other":
            # Letters of the same part of the alphabet, in any script.
            near = [[chr(n) for n in range(ord(c) & ~31, (ord(c) | 31) + 1) if chr(n).isalpha()] or [c] for c in value]
            return "".join(letters[next(draw) % len(letters)] for letters in near + near[-1:] * attempt)
        if script == "han":
            letters = HAN_GIVEN[gender] if kind.startswith("given") else parts
            return "".join(letters[next(draw) % len(letters)] for _ in range(len(value) + attempt))
        if kind.startswith("family"):
            return "".join(parts[next(draw) % len(parts)] for _ in range(4 + attempt)).capitalize()
        names = GIVEN_NAMES[script, gender]
        first = names[next(draw) % len(names)]
        # There are more people than names, so a name is told apart by a second one.
        return f"{first}-{''.join(parts[next(draw) % len(parts)] for _ in range(2 + attempt)).capitalize()}"
    if kind == "address":
        return ".".join(str(next(draw) % 254 + 1) for _ in range(4))
    if kind == "address6":
        # The range that is reserved for examples.
        return "2001:db8:" + ":".join(f"{next(draw) % 65535 + 1:x}" for _ in range(6))
    if kind == "social":
        return f"{next(draw) % 665 + 1:03}{next(draw) % 99 + 1:02}{next(draw) % 9999 + 1:04}"

    if kind == "secret" and (attempt or not any(map(str.isalnum, value))):
        # In its own format a value may have no other form, or too few; longer ones never run out.
        return "".join(chr(ord("a") + next(draw) % 26) for _ in range(len(value) + attempt))
    hexadecimal = kind == "secret" and not set(value) - set("0123456789abcdef")

    def alike(letter: str) -> str:
        for letters in ("0123456789", "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz"):
            if letter in letters:
                return letters[next(draw) % len(letters)]
        if letter.isdecimal():
            return str(next(draw) % 10)
        # Letters without capitals or of other scripts must not stay either.
        letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if letter.isupper() else "abcdefghijklmnopqrstuvwxyz"
        return letters[next(draw) % 26] if letter.isalnum() else letter

    if kind == "email":
        name = "".join(map(alike, value.split("@")[0]))
        return f"{name}@mail{next(draw) % 10 ** (6 + attempt)}.example.org"
    kept = 4 if value.startswith("AKIA") else {"secret": 0, "iban": 2, "card": 4}.get(kind, 1)
    made = value[:kept] + "".join(map(alike, value[kept:]))
    if kind == "card":
        made = next(made[:-1] + digit for digit in "0123456789" if _checked(made[:-1] + digit))
    if kind == "iban" and _iban_rest(value) == 1:
        made = f"{made[:2]}{98 - _iban_rest(made[:2] + '00' + made[4:]):02}{made[4:]}"
    return made


def write_like(mention: str, kind: str, made: str) -> str:
    """A surrogate in the format in which the text wrote the entity."""
    if kind in ("card", "phone", "iban", "social"):
        # Digits before the canonical ones, such as a country code, stay.
        places = [n for n, letter in enumerate(mention) if letter.isalnum()][-len(made):]
        letters = list(mention)
        for place, letter in zip(places, made):
            letters[place] = letter
        return "".join(letters)
    return made.upper() if mention.isupper() and kind != "secret" else made


def _entities(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted({(doc_id, kind, value) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                           for _, _, kind, value in find_entities(text or "")}, key=str)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[n] for row in rows], type_) for n, type_ in enumerate((pa.int64(), pa.string(), pa.string()))],
                names=["doc_id", "kind", "value"])

    return docs.mapInArrow(find, "doc_id bigint, kind string, value string")


def _drawn(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """kind, value, attempt and made of each entity."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [surrogate(key, kind, value, attempt) for kind, value in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([attempt] * len(made), pa.int32()),
                                              pa.array(made, pa.string())], names=["kind", "value", "attempt", "made"])

    return entities.select("kind", "value").mapInArrow(draw, "kind string, value string, attempt int, made string")


def redrawn_entities(entities: DataFrame, key: bytes) -> DataFrame:
    """Entities whose first surrogate was taken, with the attempt that gave a free one.

    A surrogate is free if it is no real value of the corpus and no other entity of its
    kind has it; of several that want the same one, the least value gets it.
    """
    real = entities.select("kind", F.col("value").alias("made"))
    settled, waiting, attempt = None, entities, 0
    while settled is None or not waiting.isEmpty():
        drawn, _ = materialize(_drawn(waiting, key, attempt), "surrogates")
        free = drawn.join(real, ["kind", "made"], "left_anti")
        if settled is not None:
            free = free.join(settled, ["kind", "made"], "left_anti")
        won, _ = materialize(free.groupBy("kind", "made").agg(F.min("value").alias("value"))
                                 .withColumn("attempt", F.lit(attempt)), "surrogates-won")
        waiting, _ = materialize(drawn.join(won, ["kind", "value"], "left_anti").select("kind", "value"),
                                 "surrogates-lost")
        settled = won if settled is None else settled.unionByName(won)
        attempt += 1
    return settled.where("attempt > 0").select("kind", "value", "attempt")


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """Documents with surrogates for personal data: doc_id, text and n_replaced.

    Found are e-mail addresses, phone, card, account and US social security numbers, IPv4 and
    IPv6 addresses, access keys and tokens, and names that a title or a common given name
    tells somewhere in the document.  Texts without any stay as they are, null texts stay
    null, and repeated rows are treated alike.  Other columns are ignored.  Whoever has the
    key can recompute the surrogate of a guessed value, so it must stay secret.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    mentions, _ = materialize(_entities(docs), "entities")
    redrawn, _ = materialize(redrawn_entities(mentions.select("kind", "value").distinct(), key), "redrawn")
    attempts, _ = materialize(mentions.join(redrawn, ["kind", "value"]).groupBy("doc_id").agg(
        F.collect_set(F.struct("kind", "value", "attempt")).alias("attempts")), "redrawn-by-document")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, again in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                tries = {(a["kind"], a["value"]): a["attempt"] for a in again or []}
                found = find_entities(text or "")
                parts, at = [], 0
                for start, end, kind, value in found:
                    made = surrogate(key, kind, value, tries.get((kind, value), 0))
                    parts += [text[at:start], write_like(text[start:end], kind, made)]
                    at = end
                texts.append("".join([*parts, text[at:]]) if found else text)
                counts.append(len(found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int32())],
                                             names=["doc_id", "text", "n_replaced"])

    return docs.join(attempts, "doc_id", "left").mapInArrow(rewrite, "doc_id bigint, text string, n_replaced int")


def secret_key() -> bytes:
    """The key in the environment variable SURROGATE_KEY, or else a new random one.

    Results agree from run to run only with a key that is set.
    """
    return os.environb.get(KEY_VARIABLE.encode()) or secrets.token_bytes(32)


def surrogate_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """The document table with surrogates for all personal data found."""
    return replace_entities(corpus_table(spark, root, "documents"), secret_key())
