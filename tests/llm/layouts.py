"""Synthetic web pages in several layouts, each with its ground-truth main text."""

import random
from collections.abc import Iterable

from tests.llm.texts import prose

LAYOUTS = {
    "semantic": "<header>{menu}</header>{notice}<main><article>{headline}{body}</article>"
    '<section class="comments">{comments}</section></main><aside>{teasers}</aside>'
    "<footer>{legal}</footer>",
    "many articles": "<nav>{menu}</nav><article>{headline}{body}</article>"
    "<section>{replies}</section><footer>{legal}</footer>",
    "nested articles": "<nav>{menu}</nav><article>{headline}{body}<div>{replies}</div></article>",
    "links in main": "<main>{menu}{headline}{body}{menu}</main><div>{legal}</div>",
    "named": '<div id="top">{menu}</div>{notice}<div class="post">{headline}{body}</div>'
    '<div class="box">{comments}</div><div id="bottom">{legal}</div>',
    "headline apart": '<div>{menu}</div><div>{headline}<div class="entry-content">{body}</div>'
    "</div><div>{teasers}</div><div>{legal}</div>",
    "anonymous": "<div>{menu}</div>{notice}<div><div>{headline}{body}</div><div>{comments}</div>"
    "</div><div>{teasers}</div><div>{legal}</div>",
    "wrapped paragraphs": "<div><h1>Site</h1>{menu}</div><div>{headline}{wrapped}</div>"
    "<div>{comments}</div><div>{legal}</div>",
    "list in the text": "<div>{menu}</div><div>{headline}{listed}</div><div>{legal}</div>",
    "comments within": "<div>{menu}</div><div>{headline}{body}<div>{comments}</div></div>",
    "table": "<table><tr><td>{menu}<td>{headline}{body}<td>{teasers}<tr><td>{legal}</table>",
    "form frame": '<form><div class="menu">{menu}</div><div>{subheadline}{body}</div>'
    '<div class="footer">{legal}</div></form>',
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page in the given layout and return its HTML and expected main text."""
    rng = random.Random(f"{layout} {seed}")

    def random_text(min_words: int, max_words: int) -> str:
        return prose(rng, rng.randint(min_words, max_words))

    def repeat_template(template: str, min_words: int, max_words: int) -> str:
        count = rng.randint(2, 6)
        return "".join(
            template.format(random_text(1, 3), random_text(min_words, max_words))
            for _ in range(count)
        )

    title = random_text(3, 9)
    paragraphs = [random_text(15, 90) for _ in range(rng.randint(2, 8))]
    *leading, last = paragraphs
    list_items = (
        " ".join(last.split()[start : start + 4])
        for start in range(0, len(last.split()), 4)
    )
    html = LAYOUTS[layout].format(
        headline=f"<h1>{title}</h1>",
        subheadline=f"<h2>{title}</h2>",
        body=_wrap_in_tags("p", paragraphs),
        wrapped=_wrap_in_tags("div", paragraphs),
        listed=f"{_wrap_in_tags('p', leading)}<ul>{_wrap_in_tags('li', list_items)}</ul>",
        menu="<ul>" + repeat_template('<li><a href="/">{}</a></li>', 1, 1) + "</ul>",
        notice=f'<div><p>{random_text(15, 35)} <a href="/">{random_text(1, 2)}</a></p></div>',
        comments=repeat_template("<div><b>{}</b><p>{}</p></div>", 10, 70),
        replies=repeat_template("<article><h4>{}</h4><p>{}</p></article>", 10, 70),
        teasers=repeat_template(
            '<div><h3><a href="/">{}</a></h3><p>{}</p></div>', 8, 25
        ),
        legal=f"<p>{random_text(10, 30)}</p>",
    )
    return html, " ".join([title, *paragraphs])


def _wrap_in_tags(tag: str, texts: Iterable[str]) -> str:
    return "".join(f"<{tag}>{text}</{tag}>" for text in texts)
