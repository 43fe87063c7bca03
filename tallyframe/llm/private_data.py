"""Personal data replaced by surrogates of the same type and format.

Every entity (an e-mail address, phone or card number, IP address, secret, or a name) gets a surrogate derived
from a key, so that one entity has one surrogate throughout the corpus.  A name is known by a title before it,
and then replaced in all of its text, with and without the title.  Surrogates are then
checked over the whole corpus: one that two entities share, or that is itself an entity found in the corpus,
is derived anew for all but one of them, until none is left.  Only the distinct entities are shuffled for that,
and only texts that may hold any are joined with their surrogates.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.numbering import packed_rows
from tallyframe.session import checkpointed
from tallyframe.sources.tables import load

# Titles that announce a name, by the gender that they state.
TITLES = {"m": "Mr|Herr|Monsieur|Señor|Sr|Sir|Господин", "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа", "x": "Dr|Prof|Доктор"}
# Syllables for new names, and how given names of a gender end, by script.
SYLLABLES = {"LATIN": "ba be da do fa fe ga ka la le li ma mi na ne ra ri sa so ta te va vi", "CYRILLIC": "ба бе ва ве га да ка ла ле ма ми на не ра ри са со та те"}
ENDINGS = {"LATIN": {"m": "n", "f": "a", "x": "l", "family": "rd"}, "CYRILLIC": {"m": "н", "f": "я", "x": "ль", "family": "ров"}}

CAPITAL = "[" + "".join(c for c in map(chr, range(0x530)) if c.isupper()) + "]"
WORD = rf"(?:{CAPITAL}['’])?{CAPITAL}[^\W\d_]+"
PARTICLES = r"(?:(?:von|van|vom|zu|zur|de|del|della|der|den|des|di|da|dos|du|la|le|el|al|bin|ter|y) )*"
# After an initial's point, these words begin a sentence and are no name.
OPENERS = "The|An?|He|She|It|They|We|I|You|Der|Die|Das|Er|Sie|Es|Wir|Ich|Le|La|Les|Il|Elle|El|Los|Las|Él|Ella|Una?|Une|Он|Она|Они|Мы|Я"
NEXT = rf"(?:-| {PARTICLES}|(?<=[ .-]{CAPITAL})\.[ -]?(?!(?:{OPENERS})\b){PARTICLES})"
NAMES = rf"{PARTICLES}(?:{WORD}|{CAPITAL}(?!\w))(?:{NEXT}(?:{WORD}|{CAPITAL}(?=\.| {WORD}))){{0,4}}(?!\w)"
NAME = re.compile(rf"(?<!\w)(?:{WORD}|{CAPITAL}(?!\w))")
MENTION = re.compile(rf"(?<!\w)(?P<initials>(?:{CAPITAL}\.[ -]?){{0,4}})(?P<name>{WORD})")
# The keyword may end or begin a longer name (DB_PASSWORD, secret_access_key) and stand in quotes.  A value has a letter
# or digit, unlike a line to fill in; in quotes it may hold any mark.
SECRET = (r"(?:[Tt](?i:oken)|[Pp](?i:assword|asswd)|[Ss](?i:ecret)|[Aa](?i:pi[_-]?key))(?i:[_-]?(?:access|key|value))*\\?[\"']?\s*[=:]\s*\\?(?P<quote>[\"'])?"
          r"(?P<secret>(?=[^\s\"'\\]*[^\W_])(?(quote)[^\s\"'\\]{8,}|[^\s\"'\\<>(){}\[\],;&]{7,}[\w=+/-]))")
ENTITY = re.compile(r"(?<![\w.+-])(?:" + "|".join([
    r"(?P<card>\d{4}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7})(?!\w)",
    r"(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\w|\.\d)",
    r"(?P<phone>\+(?=(?:[ .()-]*\d){8})\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?!\w)",
    r"(?P<accesskey>AKIA[0-9A-Z]{16})\b",
    *[rf"(?:{titles})\.? (?:(?:{TITLES['x']})\.? )*(?P<{g}>{NAMES})" for g, titles in TITLES.items()],
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,})",
]) + ")|" + SECRET)
# Any text with an entity matches this; texts that don't are passed on as they are.  Each part is what all forms of
# some kind of entity have in common, with digits of all scripts, as ``ENTITY`` takes them.
SUSPECT = r"[@=:]|\+\p{Nd}|\p{Nd}{3}|\p{Nd}\.\p{Nd}|AKIA|(?:" + "|".join(TITLES.values()) + r")\.? "


def entities(text: str) -> list[tuple[str, str, int, int]]:
    """Kind, normalised value, start and end of each entity, in order.

    Numbers are normalised to their digits, addresses and names to lower case.  Each word of a name is an entity.
    """
    found, names, gaps = [], [], [0]
    for match in ENTITY.finditer(text):
        kind = match.lastgroup
        value, (start, end) = match[kind], match.span(kind)
        gaps += match.span()
        if kind in TITLES:
            family = start + max(value.rfind(" "), value.rfind(".")) + 1
            names += [("family" if m.start() >= family else f"given{kind}", family > start, m) for m in NAME.finditer(text, start, end)]
        elif kind in ("phone", "card"):
            found.append((kind, re.sub(r"\D", "", value), start, end))
        else:
            found.append((kind, value.lower() if kind == "email" else value, start, end))
    return sorted(found + named(text, names, [*gaps, len(text)]), key=lambda e: e[2]) if names else found


def named(text: str, names: list[tuple[str, bool, re.Match]], gaps: list[int]) -> list[tuple[str, str, int, int]]:
    """The entities of the titled ``names`` (kind, whether part of a longer name, match), and of the same names in the ``gaps``.

    A name that stands alone is a given name if a longer one in the text has it as such, else a family name; an
    initial is that of a given name in the text, if one fits.
    """
    def plain(name: str) -> str:
        return name.lower().replace("’", "'")

    kinds, initials = {}, {}
    for kind, _, m in sorted(names, key=lambda n: not n[1]):
        if len(m[0]) > 1:
            kinds.setdefault(plain(m[0]), kind)
            if kind != "family":
                initials.setdefault(plain(m[0])[0], (kind, plain(m[0])))
    found = []
    for kind, longer, m in names:
        entity = (kind if longer else kinds.get(plain(m[0]), kind), plain(m[0]))
        found.append((*(initials.get(entity[1], entity) if len(m[0]) == 1 and kind != "family" else entity), *m.span()))
    for start, end in zip(gaps[::2], gaps[1::2]):
        for m in MENTION.finditer(text, start, end):
            name = plain(m["name"])
            name = name if name in kinds else name.removesuffix("s")  # as in "the Smiths"
            if name in kinds:
                found += [(*initials.get(i[0].lower(), ("givenx", i[0].lower())), *i.span())
                          for i in NAME.finditer(text, *m.span("initials"))]
                found.append((kinds[name], name, m.start("name"), m.end("name") - (name != plain(m["name"]))))
    return found


def surrogate(kind: str, value: str, key: str, attempt: int) -> str:
    """A replacement for ``value``, derived from the key: letters for letters, digits for digits, in the same
    places; a name gets a name of its gender and script.  Later attempts give other and longer ones, so that a short
    format can't be used up."""
    stream = iter(hashlib.shake_256(f"{key}|{kind}|{value}|{attempt}".encode()).digest(32 + 2 * len(value) + attempt))
    if kind == "family" or kind.startswith("given"):
        script = unicodedata.name(value[0], "LATIN").split()[0]
        script = script if script in SYLLABLES else "LATIN"
        syllables = SYLLABLES[script].split()
        return "".join(syllables[next(stream) % len(syllables)] for _ in range(min(3 + attempt // 2, 16))) + ENDINGS[script][
            "family" if kind == "family" else kind[-1]]
    if kind == "ip":
        return ".".join(str(1 + next(stream) % 223) for _ in range(4))
    fixed = {"accesskey": 4, "card": 1, "phone": 1}.get(kind, 0)
    tail = value.rindex(".") if kind == "email" else len(value)
    hexadecimal = re.fullmatch(r"[0-9a-f]+", value) and kind == "secret"

    def other(c: str) -> str:
        n = next(stream)
        if hexadecimal:
            return "0123456789abcdef"[n % 16]
        return str(n % 10) if c.isdigit() else chr(65 + n % 26) if c.isupper() else chr(97 + n % 26) if c.isalpha() else c

    longer = ("0" if kind in ("phone", "card") else "x") * (attempt // 4)
    changed = value[:fixed] + "".join(map(other, value[fixed:tail] + longer)) + value[tail:]
    return changed[:-1] + check_digit(changed[:-1]) if kind == "card" else changed


def check_digit(digits: str) -> str:
    """The last digit of a card number, by the Luhn formula."""
    doubled = (2 * int(d) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def replaced(text: str, surrogates: dict[tuple[str, str], str]) -> str:
    """``text`` with its entities replaced, each in the format in which it stands there."""
    parts, done = [], 0
    for kind, value, start, end in entities(text):
        new, old = surrogates[kind, value], text[start:end]
        if kind in ("phone", "card"):
            digits = iter(new)
            new = re.sub(r"\d", lambda _: next(digits), old) + "".join(digits)
        elif len(old) == 1:  # an initial
            new = new[0].upper()
        elif old.isupper():
            new = new.upper()
        elif kind == "family" or kind.startswith("given"):
            new = new.capitalize()
        parts += [text[done:start], new]
        done = end
    return "".join([*parts, text[done:]])


def distinct_surrogates(found: DataFrame, key: str) -> DataFrame:
    """One surrogate for each (kind, value) of ``found``; no two of a kind are equal, and none is a value of ``found``."""
    derive = F.udf(lambda kind, value, attempt: surrogate(kind, value, key, attempt), "string", useArrow=True)
    values = checkpointed(found.select("kind", "value").distinct())
    settled, waiting, attempt = None, values, 0
    while True:
        tried = checkpointed(waiting.withColumn("surrogate", derive("kind", "value", F.lit(attempt))))
        firsts = tried.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        firsts = firsts.join(values.select("kind", F.col("value").alias("surrogate")), ["kind", "surrogate"], "left_anti")
        if settled is not None:
            firsts = firsts.join(settled.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        fresh = checkpointed(firsts.select("kind", "value", "surrogate"))
        settled = fresh if settled is None else settled.unionByName(fresh)
        waiting = checkpointed(waiting.join(fresh, ["kind", "value"], "left_anti"))
        if waiting.isEmpty():
            return settled
        attempt += 1


def with_surrogates(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; other columns, NULL and clean texts stay as they are.

    Runs with the same ``key`` over the same entities give the same surrogates; without one, a key is drawn
    for the run.  Surrogates are joined by a hash of the text, so copies of a text share one row of them.
    """
    key = key or secrets.token_hex(16)
    own = F.xxhash64("text")
    suspect = F.coalesce(F.col("text").rlike(SUSPECT), F.lit(False))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = {(h, kind, value) for h, text in zip(frame["hash"], frame["text"]) for kind, value, *_ in entities(text)}
            yield pd.DataFrame(found, columns=["hash", "kind", "value"])

    found = checkpointed(docs.where(suspect).select(own.alias("hash"), "text")
                         .mapInPandas(find, "hash long, kind string, value string").distinct())
    known = (found.join(distinct_surrogates(found, key), ["kind", "value"]).groupBy("hash")
             .agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("known")))
    rewrite = F.udf(lambda text, known: replaced(text, {(k, v): s for k, v, s in known}), "string", useArrow=True)
    joined = packed_rows(docs.where(suspect)).join(known, "hash", "left")
    text = F.when(F.col("known").isNull(), F.col("row.text")).otherwise(rewrite("row.text", F.coalesce("known", F.array())))
    changed = joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")
    return docs.where(~suspect).unionByName(changed)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table with personal data replaced."""
    return with_surrogates(load(spark, tables_dir, "documents"))
