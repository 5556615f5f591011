"""A small starter training set: synthetic pages in common layouts, labelled with their main text.

The classifier uses counts and markup, not the words themselves, so pages repeat a placeholder word.
Label pages from your own crawl for better accuracy on its layouts.
"""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewledger.sources.files import create_literal_df

# Page templates, ordered from fully semantic markup to none.
_LAYOUTS = (
    "<header>{heading}{line}</header><nav>{menu}</nav><div>{line}</div><main><article>{article}"
    "</article><section>{heading}{remarks}</section></main><aside>{teasers}</aside>"
    "<footer>{remarks}</footer>",
    "<nav>{menu}</nav><div class='ad'>{line}</div><article>{article}<footer>{line}</footer>"
    "<div id='comments'>{heading}{remarks}</div></article><div>{remarks}</div><div>{links}</div>",
    "<nav>{menu}</nav><article>{article}</article>",
    "<div>{menu}</div><div>{remarks}</div><main>{article}<form>{remarks}</form></main>"
    "<div>{teasers}</div><div>{line}</div>",
    "<div id='menu'>{links}</div><div class='cookie'>{remarks}</div><div id='content'>{article}"
    "<div class='related'>{teasers}</div></div><div class='sidebar'>{heading}{remarks}</div>",
    "<nav>{menu}</nav><div class='notice'>{remarks}</div><div>{article}</div>"
    "<div class='comments'>{heading}{remarks}</div><footer>{line}</footer>",
    "<div>{label}</div><div>{menu}</div><div>{line}</div><div>{article}</div><div>{teasers}</div>"
    "<div>{line}</div>",
    "<div>{line}</div><div>{links}</div>{article}<div>{links}</div><p>{line}</p>",
    "<table><tr><td>{links}</td></tr><tr><td>{menu}</td><td>{article}</td><td>{teasers}</td></tr>"
    "<tr><td>{line}</td></tr></table>",
    "{article}",
)

# Sequences of (tag, min words, max words) block specs, mapped to their sampling weights.
_PASSAGES = {
    (("p", 15, 150),): 10,
    (("p", 1, 15),): 5,
    (("div", 25, 120),): 1,
    (("blockquote", 5, 40),): 1,
    (("p", 15, 60), ("li", 1, 12), ("li", 1, 12), ("li", 1, 12), ("p", 15, 60)): 1,
}


def example_pages(spark: SparkSession, pages_per_layout: int = 16) -> DataFrame:
    """Generate deterministic example pages for each layout, with their `html` and main `text`."""
    rng = random.Random(0)
    pages = [
        _generate_page(layout, rng)
        for layout in _LAYOUTS
        for _ in range(pages_per_layout)
    ]
    return create_literal_df(
        spark, StructType.fromDDL("html string, text string"), pages
    )


def _generate_page(layout: str, rng: random.Random) -> tuple[str, str]:
    def make_filler(min_words: int, max_words: int) -> str:
        return " ".join(["other"] * rng.randint(min_words, max_words))

    def repeat_template(template: str, min_words: int, max_words: int) -> str:
        return "".join(
            template.format(make_filler(min_words, max_words))
            for _ in range(rng.randint(1, 5))
        )

    article, text = _generate_article(
        rng, is_marked="<main>" in layout or "<article>" in layout
    )
    html = layout.format(
        article=article,
        heading=f"<h3>{make_filler(1, 4)}</h3>",
        label=make_filler(1, 4),
        line=make_filler(3, 20),
        links=repeat_template("<a href='/'>{}</a> | ", 1, 3),
        menu=f"<ul>{repeat_template('<li><a href=x>{}</a>', 1, 3)}</ul>",
        remarks=repeat_template("<p>{}</p>", 2, 90),
        teasers=f"<h3>{make_filler(1, 3)}</h3>{repeat_template('<p><a href=x>{}</a> other</p>', 3, 12)}",
    )
    return html, text


def _generate_article(rng: random.Random, is_marked: bool) -> tuple[str, str]:
    """Generate an article's HTML and text: sections of paragraphs with some links, lists and quotes.

    If semantic markup identifies the article (`is_marked`), short and link-only lines are also
    included as content.
    """
    block_specs = [
        rng.choice([("h1", 1, 12), ("h1", 1, 12), ("h2", 1, 12), ("p", 25, 150)])
    ]
    for section in range(rng.randint(1, 3)):
        block_specs += [("h2", 1, 6)] * (section > 0)
        for _ in range(rng.randint(1, 4)):
            block_specs += rng.choices(list(_PASSAGES), list(_PASSAGES.values()))[0]
    blocks = [
        (
            tag,
            rng.randint(min_words, max_words),
            rng.choice([0] * 12 + [0.1, 0.2, 0.3]) * (tag == "p"),
        )
        for tag, min_words, max_words in block_specs
    ]
    for _ in range(4 * is_marked):
        short_block = (
            rng.choice(["p", "li", "div"]),
            rng.randint(1, 12),
            rng.choice([0, 1]),
        )
        blocks.insert(rng.randint(0, len(blocks)), short_block)
    html, lines = [], []
    for tag, word_count, link_density in blocks:
        words = ["main"] * word_count
        link_word_count = int(word_count * link_density)
        link_text = " ".join(words[:link_word_count])
        plain_text = " ".join(words[link_word_count:])
        html.append(f"<{tag}><a href='/'>{link_text}</a> {plain_text}</{tag}>")
        lines.append(" ".join(words))
    return "".join(html), "\n".join(lines)
