from __future__ import annotations

import corpus_pipeline
from monthwise.llm.byte_bpe import Tokenizer, read_ranks
from monthwise.llm.queries import VOCABULARY
from tests.comparing import assert_rows
from tests.llm.texts import generate_text


def test_each_stage_consumes_previous_stage_output(spark, frame, tmp_path):
    menu = "home\nnews\ncontact"
    benchmark_item = generate_text(1, 40)
    article = generate_text(2, 300)
    texts = {
        0: f"{menu}\n{generate_text(3, 200)}",
        1: "12345 !!!",
        2: generate_text(4, 200, letters="αβγδε"),
        3: f"{menu}\n{article}",
        # Becomes a duplicate of document 3 only after that document's menu is removed.
        4: article.upper(),
        5: f"{generate_text(5, 100)} {benchmark_item} {generate_text(6, 100)}",
        6: menu,
        7: generate_text(7, 200),
    }
    rows = [
        (doc_id, text, None if doc_id == 2 else "en", "web", len(text))
        for doc_id, text in texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    frame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    frame([(0, benchmark_item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    tokenizer = Tokenizer(read_ranks(VOCABULARY))
    expected = []
    for doc_id, text in ((0, texts[0]), (3, article), (7, texts[7])):
        token_ids = tokenizer.encode(text).tolist()
        expected.append(
            (doc_id, text, "en", "web", len(text), token_ids, len(token_ids), True)
        )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), expected)
