"""What decides the result: path ratios on unmarked pages, and a language model that needs no installed package."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from callprep.llm import html_text, language_id

# made-up page without an <article> and without telling class names
STORY = "The river rose in the night, and by morning it had reached the mill. Nobody had expected it, least of all the miller. "
TOPICS = "".join(f"<li><a href=/{i}>Topic {i}</a></li>" for i in range(8))
PAGE = (f"<body><div class=a1><ul>{TOPICS}</ul></div><div class=b2><h1>Flood</h1><p>{STORY * 2}</p><h2>After</h2><p>Short.</p>"
        f"<p>{STORY}</p></div><div class=c3><div>Sign up now</div></div><div class=d4>Imprint | Terms</div></body>")


def test_path_ratios_choose_the_article(monkeypatch):
    assert html_text.main_text(PAGE) == "\n\n".join(["Flood", (STORY * 2).strip(), "After", "Short.", STORY.strip()])
    monkeypatch.setattr(html_text, "content_paths", lambda found: {b.element.path for b in found})
    everything = html_text.main_text(PAGE)
    assert "Topic 3" in everything and "Imprint" in everything


def test_language_model_loads_without_the_package(spark, tmp_path):
    rows = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "de"), ("x", None)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    code = ("import pickle, sys; m = pickle.load(sys.stdin.buffer); m.score(['the', 'unseen']); print(*m.languages, 'callprep' in sys.modules)")
    plain = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], input=cloudpickle.dumps(model), capture_output=True, cwd=tmp_path, env=plain, timeout=60)
    assert done.stdout.decode().split() == ["de", "en", "False"], done.stderr.decode()


@pytest.mark.parametrize("share, known", [(0.0, {"a", "b", "c"}), (0.2, {"a", "b"}), (0.5, {"a"})])
def test_known_words_make_up_a_share_of_their_language(spark, monkeypatch, share, known):
    monkeypatch.setattr(language_id, "WORD_SHARE", share)
    model = language_id.train(spark.createDataFrame([("a a a a a b b b c a", "en")], "text string, lang string"))
    assert set(model.words.place) == known
