"""Extract obligation records from provisions: subject, action, deadline and frequency.

A small regex grammar with no length limits splits each sentence into clauses, one per duty phrase.
The subject is a noun phrase not governed by a preposition, searched for before the verb and then
after it. Each coordinated action becomes a separate duty. Negated duties and duties whose subject
is "nessuno" are exemptions and produce no record.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake import presets
from civiclake.functions.expressions import (
    ColumnOrName,
    evaluate_once,
    first_true,
    alias_columns,
    named_struct,
    reusable,
)
from civiclake.functions.identifiers import stable_id
from civiclake.functions.numbers import safe_ratio
from civiclake.functions.text import clean_lower, with_word_boundaries
from civiclake.operators.common.skew import latest_retrieved_per_key
from civiclake.operators.legal.screening import ANY_FLAG, flag_provisions

# Phrases that mark the following action as mandatory.
DUTY_PHRASES = (
    r"(?:è|sono) (?:altresì |inoltre |comunque )?(?:tenut|obbligat)[oaie](?:, [^,]+,)? ad?",
    r"(?:dev(?:e|ono)|dovr(?:à|anno)),?",
    r"ha(?:nno)? l'obbligo di",
)

# Verbs that express a duty on their own, since laws state obligations in the present indicative.
DUTY_VERBS = (
    r"(?:alleg|comunic|consegn|deposit|dichiar|invi|notific|pag|present|vers)a(?:no)?",
    r"(?:corrispond|esibisc|trasmett)(?:e|ono)",
)

# Word prefixes per subject type. The earliest match in the text is used; dict order breaks ties.
SUBJECT_TYPES = {
    "ente": (
        r"ent[ei]\b|amministrazion|autorit|minister|region[ei]|provinci[ae]\b|comun[ei]\b|giunta"
        r"|consigli[oi]?\b|commission|comitat|consulta\b|osservatori|uffici|servizi|sportell"
        r"|prefett|questur|sindac[oi]|aziend[ae] (?:sanitari|ospedalier)|camer[ae] di commercio"
    ),
    "professionista": (
        r"professionist|tecnic[oi]|legal[ei] incaricat|avvocat|notai|perit|progettist|architett"
        r"|ingegner|geometr|commercialist|medic[oi]|revisor|consulent|agronom|geolog"
    ),
    "impresa": (
        r"impres|imprenditor|societ|aziend|gestor|operator|esercent|esercizi|titolar|subentrant"
        r"|dator|ditt[ae]|cooperativ|commerciant|appaltator|artigian|produttor|fornitor"
    ),
    "cittadino": (
        r"cittadin|richiedent|proprietari|interessat|resident|contribuent|utent|genitor|student"
        r"|pensionat|elettor|elettric|person[ae] fisic|lavorator|inquilin|ered[ei]"
    ),
    presets.OTHER: r"associazion|condomin|parrocchi|fondazion",
}

# Patterns per obligation type, as (verb stems, object noun stems).
OBLIGATION_TYPES = {
    "pagamento": ("versa|paga|corrispond|salda", "pagament|versament"),
    "domanda": ("(?:ri)?chied", "domand|istanz|richiest"),
    "dichiarazione": (
        "dichiara|attesta|autocertifica",
        "dichiarazion|autocertificazion",
    ),
    "rinnovo": ("rinnova|proroga", "rinnov|prorog"),
    "comunicazione": (
        "comunica|notifica|segnala|informa",
        "comunicazion|segnalazion|avvis",
    ),
    "registrazione": (
        "iscriv|registra|annota|aggiorna|conserva",
        "iscrizion|registrazion",
    ),
}
# Verbs classified as document submission unless their object indicates a more specific type.
SENDING_VERBS = (
    "presenta|trasmett|invia|inoltra|deposita|consegna|esibi|allega|produ|forni"
)

# Base numerals for composing numbers below 1000: 1 to 19, and the tens from 20 to 90.
SMALL_NUMERALS = (
    "uno due tre quattro cinque sei sette otto nove dieci undici dodici tredici quattordici"
    " quindici sedici diciassette diciotto diciannove"
).split()
TENS = "venti trenta quaranta cinquanta sessanta settanta ottanta novanta".split()

# A period after these citation abbreviations, or after a single letter, does not end a sentence.
ABBREVIATIONS = "art artt co lett nn par all lgs dlgs dpr reg dir cod cfr ss mm".split()


def build_number_word_lookup() -> dict[str, int]:
    """Map Italian number words to 1-999, handling vowel elision before "uno" and "otto"."""

    def build_spellings(prefix: str, suffix: str) -> set[str]:
        return {
            prefix + suffix,
            prefix[:-1] + suffix if suffix.startswith(("u", "o")) else prefix + suffix,
        }

    below_20 = {word: value for value, word in enumerate(SMALL_NUMERALS, 1)} | {
        "un": 1,
        "tré": 3,
    }
    units = {"": 0} | {word: value for word, value in below_20.items() if value < 10}
    below_100 = units | below_20
    for value, tens in zip(range(20, 100, 10), TENS):
        below_100 |= {
            word: value + units[unit]
            for unit in units
            for word in build_spellings(tens, unit)
        }
    numbers = dict(below_100)
    for value, multiplier in zip(range(100, 1000, 100), ["", *SMALL_NUMERALS[1:]]):
        for suffix, remainder in below_100.items():
            numbers |= dict.fromkeys(
                build_spellings(f"{multiplier}cento", suffix), value + remainder
            )
    return {word: value for word, value in numbers.items() if value}


def _regex_any_of(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


_WORD_START = r"(?<![\p{L}\p{N}])"
_ARTICLE = r"(?:(?:il|lo|la|i|gli|le|uno?|una) |l'|un')"
_DETERMINER = rf"{_WORD_START}(?:{_ARTICLE}|(?:ogni|chi|chiunque|tutt[ie]|(?:ciasc|ness)un[oa]?)\b)"
_PREPOSITION = (
    rf"{_WORD_START}(?:(?:di|ad?|da|in|con|su|per|tra|fra|entro|dopo|secondo|presso|verso|oltre|senza"
    r"|tramite|mediante|durante|salv[oa]|previ[oa]|almeno|tutt[ie]"
    r"|(?:de|a|da|ne|su)(?:l|llo|lla|i|gli|lle)) |(?:de|a|da|ne|su)ll')"
)
_NON_PREPOSITIONAL_PHRASE = rf"(?={_DETERMINER})(?<!{_PREPOSITION})"
_RELATIVE = rf"{_WORD_START}(?:che|cui|chi|chiunque|qual[ei]|se|qualora|quando) "
_INFINITIVE = (
    r"(?!(?:titolare|opere|lettere|parere|ingegnere|cantiere|quartiere)\b)"
    r"(?:\p{L}+(?:[aei]re|rre|[aei]r(?:si|ne|l[oaie]))|far|dar)\b"
)
_PERMISSION = r"(?:può|possono|potr(?:à|anno)|ha(?:nno)? facoltà di) "

_DUTY_PHRASE = f"{_regex_any_of(DUTY_PHRASES)} "
# After an article these words are nouns, and after "che" or "si" they do not impose a duty.
_DUTY_VERB = (
    rf"(?={_regex_any_of(DUTY_VERBS)},? )"
    rf"(?<!{_PREPOSITION}|{_WORD_START}(?:{_ARTICLE}|ogni |si )|{_RELATIVE}(?:non )?)"
)
_DUTY = rf"{_WORD_START}(?:{_DUTY_PHRASE}|{_DUTY_VERB})"
_SENTENCE_END = (
    rf"(?:[;!?]|\.(?<!\b{_regex_any_of([*ABBREVIATIONS, '[a-z]'])}\.))(?: |\z)"
)
_CLAUSE_SEPARATOR = r"(?:,? (?:ed?|ma|mentre)|,) "
# A noun phrase starts a clause if followed by a duty that is not directly after "e". An intervening
# noun phrase starts the clause instead, unless it is in a relative clause on a known subject type.
_PARTY = rf"{_DETERMINER} ?(?:{_ARTICLE})?{_regex_any_of(SUBJECT_TYPES.values())}"
_FURTHER_DUTY = rf" (?:ed?|ma|nonché) (?:non )?{_DUTY}"
_WITHIN_CLAUSE = rf"(?:(?!{_CLAUSE_SEPARATOR}{_DETERMINER}|{_FURTHER_DUTY}).)*?"
_DESCRIBED_PARTY = rf"{_PARTY}{_WITHIN_CLAUSE}{_RELATIVE}(?:(?!{_CLAUSE_SEPARATOR}{_PARTY}|{_FURTHER_DUTY}).)*?"
_NEXT_CLAUSE = rf"{_CLAUSE_SEPARATOR}(?=(?:{_DETERMINER}{_WITHIN_CLAUSE}|{_DESCRIBED_PARTY}){_DUTY})"
# Capture groups: text before the duty, optional negation, text after the duty.
_CLAUSE = rf"\G(.*?)({_WORD_START}non )?{_DUTY}(.+?)(?:{_NEXT_CLAUSE}|{_CLAUSE_SEPARATOR}\z|\z)"
_NEXT_ACTION = (
    rf",? (?:ed?|ma|nonché) (?:(?:ad? |di )?(?={_INFINITIVE})"
    rf"|(?=(?:non )?(?:{_DUTY}|{_PERMISSION})))"
)
# Subjects are classified by head noun and genitives only, so other modifiers are stripped.
_SUBJECT_TAIL = (
    r" (?:che|di cui|con|in|per|presso|(?:a|da|ne|su)(?:l|ll|llo|lla|i|gli|lle)?)\b.*"
)
_DEADLINE = r"(?:entro|non oltre) (?:il termine di )?([0-9]+|\p{L}+) giorn[oi]"
_FREQUENCY = r"con cadenza \p{L}+|(?:annual|semestral|trimestral|mensil)mente"
_SANCTION = r"(?<!senza |senza alcuna )(?:sanzion[ei]|decadenza)"


def _extract(text: Column, pattern: str, group: int = 0) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def _extract_subject_before(prefix: Column) -> Column:
    """Extract the subject from the text before the verb, skipping adverbials and parentheticals.

    A comma-separated segment is a candidate only if it starts with a determiner. In the segment
    next to the verb, the subject may also follow an adverbial, as in "entro un mese l'impresa".
    """
    segments = F.split(prefix, ", ")
    candidates = F.filter(segments, lambda segment: segment.rlike(rf"\A{_DETERMINER}"))
    fallback = _extract(F.element_at(segments, -1), f"{_NON_PREPOSITIONAL_PHRASE}.*")
    # Text before "e" plus a new noun phrase is an earlier clause, unless it has a relative clause.
    earlier_clause = rf"\A(?:(?!{_RELATIVE}).)*? ed? (?={_DETERMINER})"
    phrase = F.coalesce(F.try_element_at(candidates, F.lit(-1)), fallback)
    return F.trim(
        F.regexp_replace(phrase, rf"{earlier_clause}| (?:non )?{_PERMISSION}.*", "")
    )


def _extract_subject_after(suffix: Column) -> Column:
    """Extract the subject after the action: a known subject type, or else a second noun phrase."""
    party = rf"{_NON_PREPOSITIONAL_PHRASE}{_PARTY}[^,]*"
    first_phrase = rf"\A(?>.*?{_WORD_START}(?:{_ARTICLE}|all'))"
    second_phrase = rf"{first_phrase}.* (?<!, |\be |\bed |[aei]re )({_NON_PREPOSITIONAL_PHRASE}[^,]*)"
    return F.coalesce(_extract(suffix, party), _extract(suffix, second_phrase, 1))


def _classify_subject(subject: Column) -> Column:
    def classify(keyword: Column) -> Column:
        conditions = {
            name: keyword.rlike(rf"\A(?:{pattern})")
            for name, pattern in SUBJECT_TYPES.items()
        }
        return first_true(conditions, presets.OTHER)

    head_phrase = F.regexp_replace(subject, _SUBJECT_TAIL, "")
    return evaluate_once(
        _extract(
            head_phrase, f"{_WORD_START}{_regex_any_of(SUBJECT_TYPES.values())}.*"
        ),
        classify,
    )


def _classify_obligation(action: Column) -> Column:
    """Classify an action by verb, then by object; sending verbs default to document submission."""

    def classify(verb_phrase: Column) -> Column:
        by_verb, by_object = {}, {}
        for name, (verbs, nouns) in OBLIGATION_TYPES.items():
            light_verb_pattern = rf"(?:provved|proced)ere al(?:la |l'| )(?:{nouns})"
            by_verb[name] = verb_phrase.rlike(
                rf"\A(?:(?:fare? )?(?:{verbs})|{light_verb_pattern})"
            )
            by_object[name] = verb_phrase.rlike(
                rf"{_WORD_START}(?={nouns})(?<!{_PREPOSITION}{_ARTICLE}?)"
            )
        by_sending_verb = {
            "trasmissione_documenti": verb_phrase.rlike(rf"\A(?:{SENDING_VERBS})")
        }
        return F.coalesce(
            first_true(by_verb), first_true(by_object | by_sending_verb, presets.OTHER)
        )

    return evaluate_once(
        _extract(
            action, rf"(?:\A{_regex_any_of(DUTY_VERBS)}\b|{_WORD_START}{_INFINITIVE}).*"
        ),
        classify,
    )


def _extract_deadline_days(text: Column) -> Column:
    number_lookup = F.from_json(
        F.lit(json.dumps(build_number_word_lookup())), "map<string, int>"
    )
    matches = F.regexp_extract_all(text, F.lit(with_word_boundaries(_DEADLINE)), 1)
    numbers = F.transform(
        matches, lambda days: F.coalesce(days.try_cast("int"), number_lookup[days])
    )
    return F.array_compact(numbers)


def _extract_clause_duties(clause: Column) -> Column:
    """Extract duties from a clause struct with fields `text`, `opening`, `negation` and `rest`."""

    def extract_duties(subject: Column) -> Column:
        def is_duty(action: Column) -> Column:
            is_imposed = (clause.negation == "") | action.rlike(rf"\A{_DUTY_PHRASE}")
            return is_imposed & ~action.rlike(rf"\A(?:non |{_PERMISSION})")

        def build_duty(action: Column) -> Column:
            # An action with no deadline or frequency of its own inherits it from the whole clause.
            action_text = F.concat(clause.opening, action)
            days = F.coalesce(
                F.nullif(_extract_deadline_days(action_text), F.array()),
                _extract_deadline_days(clause.text),
            )
            frequencies = (
                _extract(text, with_word_boundaries(_FREQUENCY))
                for text in (action_text, clause.text)
            )
            return named_struct(
                subject_type=_classify_subject(subject),
                obligation_type=_classify_obligation(action),
                subject=subject,
                action=F.regexp_replace(action, rf"\A{_DUTY_PHRASE}", ""),
                deadline_days=days,
                frequency=F.coalesce(*frequencies),
                has_sanction=clause.text.rlike(with_word_boundaries(_SANCTION)),
            )

        subject_follows_verb = ~clause.opening.contains(subject)
        verb_phrase = F.when(
            subject_follows_verb, F.replace(clause.rest, F.concat(F.lit(" "), subject))
        )
        actions = F.filter(
            F.split(verb_phrase.otherwise(clause.rest), _NEXT_ACTION), is_duty
        )
        return F.when(subject.startswith("nessun"), F.array()).otherwise(
            F.transform(actions, build_duty)
        )

    return evaluate_once(
        F.coalesce(
            _extract_subject_before(clause.opening), _extract_subject_after(clause.rest)
        ),
        extract_duties,
    )


@reusable
def find_duties(text: ColumnOrName) -> Column:
    """Return all duties in `text` in order of appearance, or null if the text is blank."""

    def parse_clause(clause: Column) -> Column:
        groups = enumerate(("opening", "negation", "rest"), 1)
        fields = {
            name: F.regexp_extract(clause, _CLAUSE, group) for group, name in groups
        }
        return named_struct(text=clause, **fields)

    sentences = F.split(
        F.replace(clean_lower(text), F.lit("’"), F.lit("'")), _SENTENCE_END
    )
    clauses = F.transform(
        sentences, lambda sentence: F.regexp_extract_all(sentence, F.lit(_CLAUSE), 0)
    )
    return F.flatten(
        F.transform(
            F.transform(F.flatten(clauses), parse_clause), _extract_clause_duties
        )
    )


def parse_obligations(provisions: DataFrame) -> DataFrame:
    """Return one row per duty in each flagged provision's latest text, numbered in text order.

    `deadline_days` lists every deadline of the duty, and is empty if it has none.
    """
    duties = F.when(F.col(ANY_FLAG), find_duties("provision_text")).alias("duties")
    extracted = flag_provisions(provisions).select(
        "provision_id", "retrieved_at", "act_id", duties
    )
    return (
        latest_retrieved_per_key(extracted, "provision_id")
        .select("provision_id", "act_id", F.posexplode("duties").alias("place", "duty"))
        .withColumn("obligation_number", F.col("place") + 1)
        .withColumn(
            "obligation_id",
            stable_id("obligation", "provision_id", "obligation_number"),
        )
        .select(
            "obligation_id", "provision_id", "obligation_number", "act_id", "duty.*"
        )
    )


def evaluate_obligation_extraction(annotated: DataFrame) -> DataFrame:
    """Compute extraction precision and recall per subject type and obligation type.

    Extracted and annotated duties are compared within each sample. Unannotated samples are
    excluded, and annotation errors count as extraction errors.
    """
    type_columns = ["subject_type", "obligation_type"]

    def tag_duties(duties: Column, is_annotated: bool) -> Column:
        def tag_duty(duty: Column) -> Column:
            return named_struct(
                **{name: duty[name] for name in type_columns},
                is_noted=F.lit(is_annotated),
            )

        return F.coalesce(F.transform(duties, tag_duty), F.array())

    duty_arrays = tag_duties(F.col("noted_duties"), True), tag_duties(
        find_duties("provision_text"), False
    )
    predicted = F.sum("found")
    expected = F.sum("noted")
    true_positives = F.sum(F.least("found", "noted"))
    metrics = {
        "found_count": predicted,
        "noted_count": expected,
        "agreed_count": true_positives,
        "precision": safe_ratio(true_positives, predicted),
        "recall": safe_ratio(true_positives, expected),
    }
    return (
        annotated.dropna(subset="noted_duties")
        .select("sample_id", F.inline(F.concat(*duty_arrays)))
        .groupBy("sample_id", *type_columns)
        .agg(
            F.count_if(~F.col("is_noted")).alias("found"),
            F.count_if("is_noted").alias("noted"),
        )
        .groupBy(*type_columns)
        .agg(*alias_columns(metrics))
    )
