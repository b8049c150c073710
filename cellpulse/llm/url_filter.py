"""Page addresses judged by site rules and, where none fits, by a weighted vocabulary."""

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that leave no doubt, in the spellings of several languages.
STRICT_WORDS = (
    # sex
    "porn", "porno", "pornography", "pornographie", "pornografia", "xxx", "xvideo", "hentai", "milf", "blowjob", "handjob", "gangbang", "bukkake", "creampie",
    "deepthroat", "camgirl", "sexcam", "sexchat", "sextape", "escort", "callgirl", "fetish", "bdsm", "upskirt", "cumshot", "masturbation", "jerkoff", "sexshop",
    "sexkontakte", "erotikchat", "nutten", "ficken", "titten", "pornofilm", "sexfilm", "salope", "baise", "plancul", "putas", "follando", "coño", "tetas", "scopare", "troie", "putaria", "buceta",
    # gambling
    "casino", "kasino", "cassino", "sportsbook", "bookmaker", "blackjack", "baccarat", "roulette", "ruleta", "tragaperras", "spielautomaten", "gluecksspiel", "glücksspiel", "sportwetten",
    "wettbüro", "parissportifs", "apuestas", "scommesse", "apostas", "betting", "slotmachine", "videopoker",
    # drugs and medicines without prescription
    "viagra", "cialis", "levitra", "kamagra", "tramadol", "xanax", "oxycontin", "phentermine", "sildenafil", "tadalafil", "potenzmittel",
    # stolen software and goods, fraud
    "warez", "keygen", "nulled", "crackz", "serialz", "carding", "cvvshop", "fullz", "darkmarket", "ponzi", "getrichquick",
)
#: What joins such a word to one name, as in "pornhub" or "freecasino".
STRICT_ENDINGS = ("", "s", "es", "hub", "tube", "cam", "cams", "chat", "club", "games", "live", "online", "shop", "site", "sites", "video", "videos", "world")
STRICT_BEGINNINGS = ("free", "best", "live", "online", "my", "top", "gratis")

#: Words that stand in many harmless addresses; only several different ones together tell something.
SOFT_WORDS = (
    "adult", "amateur", "babe", "cam", "erotic", "erotik", "dating", "hookup", "hot", "lingerie", "naked", "nude", "nackt", "nue", "desnuda", "sex", "sexy", "sexe", "sexo", "singles", "strip", "teen", "webcam",
    "bet", "bingo", "bonus", "freespin", "gambling", "gamble", "jackpot", "lotto", "lottery", "odds", "poker", "slot", "spins", "tipster", "wager", "wette", "pari", "apuesta",
    "cheap", "billig", "discount", "replica", "fake", "free", "gratis", "gratuit", "kostenlos", "deal", "prize", "winner", "giveaway", "voucher", "miracle", "guaranteed",
    "pill", "pharmacy", "pharma", "steroid", "diet", "detox", "rezeptfrei", "cannabis", "weed", "vape",
    "crack", "cracked", "torrent", "serial", "hack", "hacked", "leak", "leaked", "proxy", "unblocked", "stream", "download",
    "loan", "payday", "credit", "kredit", "forex", "crypto", "bitcoin", "invest", "profit", "millionaire", "income", "cash",
    "spam", "farm", "malware", "phishing", "popup", "clickbait", "traffic", "backlink", "seo",
)

STRICT_TERMS = tuple(dict.fromkeys([w + end for w in STRICT_WORDS for end in STRICT_ENDINGS] + [start + w for w in STRICT_WORDS for start in STRICT_BEGINNINGS]))
#: Each soft word with its plural, which counts as the same word.
SOFT_TERMS = {form: word for word in SOFT_WORDS for form in (word, f"{word}s", f"{word}es")}


def terms_automaton(strict: Iterable[str], soft: dict[str, str] | Iterable[str]):
    """An Aho-Corasick automaton whose hits carry the form found, its word and whether it is strict."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    words = soft if isinstance(soft, dict) else {term: term for term in soft}
    for is_strict, forms in ((False, words.items()), (True, ((term, term) for term in strict))):
        for form, word in forms:
            automaton.add_word(form, (form, word, is_strict))
    automaton.make_automaton()
    return automaton


def term_hits(automaton, url: str) -> tuple[set[str], set[str]]:
    """Different strict and soft words that stand in ``url`` by themselves, between characters that are no letters."""
    found: tuple[set[str], set[str]] = (set(), set())
    for end, (form, word, is_strict) in automaton.iter(url):
        start = end - len(form)
        if not (start >= 0 and url[start].isalpha()) and not url[end + 1 : end + 2].isalpha():
            found[not is_strict].add(word)
    return found


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule for this host or a domain above it whose path starts the address's path."""
    fits = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        on_site = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + rest)
        fits = F.when(on_site, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]] = (),
    strict: Iterable[str] = STRICT_TERMS,
    soft: dict[str, str] | Iterable[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """(page_id, host, path, rule, verdict, strict_hits, soft_hits) for each row of ``pages`` (page_id, url).

    ``rules`` are pairs like ("example.com/en/", "block").  Where no rule fits,
    an address is blocked for one strict term or ``soft_limit`` different soft
    ones; ``soft`` may map several forms to one word.  Escaped letters are read
    as what they stand for.  A null address or one without ``://`` has an empty host and path,
    which no rule fits.  Repeated rows give a row each.
    """
    strict, soft = tuple(strict), soft if isinstance(soft, dict) else tuple(soft)

    @F.pandas_udf("strict_hits int, soft_hits int")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = terms_automaton(strict, soft)
        for urls in batches:
            found = [term_hits(automaton, unquote(url).lower()) for url in urls]
            yield pd.DataFrame([(len(a), len(b)) for a, b in found], columns=["strict_hits", "soft_hits"], dtype="int32")

    address = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), hits(F.coalesce("url", F.lit(""))).alias("hits"))
    judged = address.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    by_terms = F.when((F.col("hits.strict_hits") >= 1) | (F.col("hits.soft_hits") >= soft_limit), "block").otherwise("allow")
    rule, verdict = (F.col("fit.rule"), F.coalesce("fit.verdict", by_terms)) if rules else (F.lit(None).cast("string"), by_terms)
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "hits.strict_hits", "hits.soft_hits")
