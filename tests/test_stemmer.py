"""Porter2 stems of published examples."""

from wordloom.functions.stemmer import stem

EXAMPLES = {
    "consign": "consign", "consigned": "consign", "consigning": "consign", "consignment": "consign",
    "knackeries": "knackeri", "generously": "generous", "caresses": "caress", "flies": "fli", "dies": "die",
    "denied": "deni", "agreed": "agre", "humbled": "humbl", "sized": "size", "meeting": "meet",
    "stating": "state", "itemization": "item", "sensational": "sensat", "traditional": "tradit",
    "reference": "refer", "colonizer": "colon", "plotted": "plot", "happy": "happi", "running": "run",
    "hopeful": "hope", "national": "nation", "cries": "cri", "ties": "tie", "gas": "gas", "gaps": "gap",
    "communication": "communic", "generate": "generat", "skies": "sky", "news": "news",
}


def test_published_examples():
    assert {w: stem(w) for w in EXAMPLES} == EXAMPLES


def test_non_english_words_and_digits_pass_through():
    assert stem("floxhünvynzérk") == "floxhünvynzérk"
    assert stem("1,000") == "1,000"
    assert stem("ab") == "ab"
