"""Tests for rule-based obligation extraction. All legal texts are synthetic and hand-labelled."""

from pyspark.sql import functions as F

from civiclake.operators.legal.obligations import (
    evaluate_obligation_extraction,
    find_duties,
)
from civiclake.plans import legal
from tests.support import evaluate, make_df, collect_sorted

LONG_RELATIVE_CLAUSE = (
    "che gestisce il bar e la mensa " + "di un lontano borgo montano " * 400
)

KINDS = {
    "Ai fini del rinnovo della licenza, l'impresa deve presentare la domanda.": [
        "impresa domanda"
    ],
    "È tenuto a presentare la domanda il titolare.": ["impresa domanda"],
    "L'impresa di cui al d.lgs. 81/2008 deve presentare la domanda.": [
        "impresa domanda"
    ],
    "Nessuna impresa deve presentare la domanda.": [],
    "Non deve pagare il canone nessun utente, né alcun erede.": [],
    "In caso di avviso del comune il gestore comunica i turni.": [
        "impresa comunicazione"
    ],
    "Il notaio, sentiti il comune e la regione, deposita l'atto.": [
        "professionista trasmissione_documenti"
    ],
    "Il primo e unico legale rappresentante della società dovrà versare il bollo.": [
        "impresa pagamento"
    ],
    "Ciascun erede è altresì tenuto, se noto, a provvedere al pagamento.": [
        "cittadino pagamento"
    ],
    "Tutti gli artigiani devono, senza indugio, inviare al sindaco una nuova istanza.": [
        "impresa domanda"
    ],
    "L'impresa che presenta la domanda deve esibire la ricevuta del pagamento.": [
        "impresa trasmissione_documenti"
    ],
    "Il circolo con sede nel comune deve iscriversi e deve rinnovare la tessera.": [
        "altro registrazione",
        "altro rinnovo",
    ],
    "Il medico può assentarsi ma deve informare l'ufficio.": [
        "professionista comunicazione"
    ],
    "La questura non deve pagare ma deve dichiarare i fatti.": ["ente dichiarazione"],
    "Il gestore deve pagare il bollo e può chiedere il rimborso.": [
        "impresa pagamento"
    ],
    "La consegna dei premi segue la notifica del bando.": [],
    f"Il comune invia gli atti e la cooperativa {LONG_RELATIVE_CLAUSE}deve saldare le spese.": [
        "ente trasmissione_documenti",
        "impresa pagamento",
    ],
}


def test_classifies_subject_and_obligation_types(spark):
    actual = [
        ["{subject_type} {obligation_type}".format(**duty) for duty in duties]
        for duties in evaluate(spark, find_duties, KINDS)
    ]
    assert dict(zip(KINDS, actual)) == KINDS


def test_extracts_all_deadlines_in_clause(spark):
    cases = {
        "L'ente deve presentare la domanda di cui al d.lgs. 81/2008 entro 30 giorni.": [
            [30]
        ],
        "Deve pagare entro quaranta giorni o entro trecentosessantacinque giorni": [
            [40, 365]
        ],
        "L'ente deve pagare entro ventun giorni, non oltre centottanta giorni.": [
            [21, 180]
        ],
        "L'ente deve pagare entro ventitré giorni, anzi entro pochi giorni.": [[23]],
        "Entro 30 giorni l'impresa deve pagare.": [[30]],
        "L'impresa, entro trenta giorni, deve pagare.": [[30]],
        "L'ente deve pagare entro 60 giorni ovvero, nelle isole, entro 240 giorni.": [
            [60, 240]
        ],
        "L'ente deve pagare entro 5 giorni e iscriversi entro 9 giorni.": [[5], [9]],
        "L'ente deve pagare e iscriversi entro 9 giorni; il perito deve tacere.": [
            [9],
            [9],
            [],
        ],
    }
    actual = evaluate(spark, find_duties, cases)
    assert [[duty["deadline_days"] for duty in duties] for duties in actual] == list(
        cases.values()
    )


def test_subject_after_verb_is_excluded_from_action(spark):
    texts = ["Deve pulire il cortile il custode", "Deve pulire il cortile"]
    actual = [
        (duty["subject"], duty["action"])
        for (duty,) in evaluate(spark, find_duties, texts)
    ]
    assert actual == [("il custode", "pulire il cortile"), (None, "pulire il cortile")]


def test_accuracy_counts_each_obligation_once_and_skips_unannotated_texts(spark):
    repeated_text = "L'ente deve pagare. L'ente deve pagare."
    label = ("ente", "pagamento")
    rows = [
        (1, repeated_text, [label]),
        (2, None, [label, label]),
        (3, repeated_text, None),
    ]
    accuracy_df = evaluate_obligation_extraction(
        make_df(spark, "annotated_provisions", rows)
    )
    assert collect_sorted(accuracy_df) == [(*label, 2, 3, 1, 1 / 2, 1 / 3)]


def test_extraction_agrees_with_manual_annotations(spark, sample_dir):
    counts = (F.sum(f"{name}_count") for name in ("found", "noted", "agreed"))
    extracted, annotated, matched = (
        legal.obligation_accuracy(spark, sample_dir).agg(*counts).first()
    )
    assert matched > 0.88 * max(extracted, annotated)
