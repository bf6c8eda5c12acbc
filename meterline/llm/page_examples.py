"""Synthetic pages in common layouts, used to train the default extraction decision tree.

Main content uses one marker word and boilerplate uses another, so each block's label is known.
Text length varies widely in both classes, which keeps the tree from relying on length when the
markup is more informative.
"""

import random
import re

MAIN_WORD, _OTHER_WORD = "story", "other"

_LAYOUTS = (
    "{top}<article>{title}{prose}</article>{bottom}",
    "{top}<main><article><header>{title}<p>{label}</p></header>{prose}{advert}{prose}"
    "<footer>{label}</footer></article><section id=comments>{remarks}</section></main>{bottom}",
    "<div>{menu}</div><div>{blurb}</div><article>{title}{prose}{table}<div>{prose}</div></article>"
    "<div>{remarks}</div><div>{blurb}</div>",
    "<main><div>{label}</div><article>{title}<section>{prose}</section><section>{prose}</section>"
    "<div>{menu}</div></article><div>{remarks}</div></main>",
    "{top}<div id=content>{title}<div class=text>{prose}{advert}{long}{table}</div></div>{bottom}"
    "<div>{blurb}</div>",
    "<div>{menu}</div><div>{blurb}</div><main>{title}{prose}{advert}<div>{menu}</div></main>"
    "<div>{remarks}</div>",
    "<div>{menu}</div><div>{note}</div><div>{title}{prose}{long}{prose}</div><div>{menu}</div>"
    "<div>{note}</div>",
    "<div class=a>{label}{menu}</div><div class=b>{title}<div class=c>{long}{prose}</div></div>"
    "<div class=d><h3>{label}</h3><div>{note}</div><div>{note}</div></div><div>{note}</div>",
    "<table><tr><td>{label}<tr><td>{menu}<td>{title}{long}{prose}<td>{note}{menu}"
    "<tr><td>{note}</table>",
    "<div>{links}</div><div>{title}<div>{long}</div><div>{long}</div><div>{long}</div></div>"
    "<div>{links}</div><div>{note}</div>",
    "{menu}{title}{prose}{long}<p>{links}</p>{advert}",
    "{top}<div>{title}{long}{advert}{prose}</div>{bottom}",
    "<div>{menu}</div><div>{headline}{long}{prose}</div><div>{label}{remarks}{remarks}</div>",
    "{top}<article><div>{title}{long}</div><div>{prose}</div></article>{bottom}",
    "{prose}",
)

# Boilerplate that is identifiable from its markup, keyed by the placeholder that samples from it.
_BOILERPLATE_TEMPLATES = {
    "top": (
        "<nav>{menu}</nav>",
        "<header><h1>{label}</h1></header>",
        "<div class=cookie>{blurb}</div>",
        "<div class=ad>{blurb}</div>",
    ),
    "advert": ("<div class=advert>{blurb}</div>", "<p class=promo>{note}</p>"),
    "bottom": (
        "<footer>{blurb}</footer>",
        "<aside><article><h1>{label}</h1>{blurb}</article></aside>",
        "<div class=comments>{remarks}</div>",
        "<form>{blurb}<button>{label}</button></form>",
    ),
}


class _PageGenerator:
    """Renders pages, filling each placeholder from boilerplate or the method of the same name."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def fill(self, layout: str) -> str:
        return re.sub(r"\{(\w+)\}", lambda match: self._slot(match[1]), layout)

    def _slot(self, name: str) -> str:
        if name not in _BOILERPLATE_TEMPLATES:
            return getattr(self, name)()
        templates = _BOILERPLATE_TEMPLATES[name]
        return self.fill(
            "".join(
                self._random.sample(templates, self._random.randint(1, len(templates)))
            )
        )

    def _words(self, word: str, min_words: int, max_words: int) -> str:
        return f"{word} " * round(
            min_words * (max_words / min_words) ** self._random.random()
        )

    def _link(self, word: str) -> str:
        return f"<a href=page>{self._words(word, 1, 6)}</a>"

    def _paragraph(self) -> str:
        tag = self._random.choice(["p"] * 6 + ["h2", "blockquote", "pre", "li"])
        has_link = self._random.random() < 0.2
        link = self._link(MAIN_WORD) + self._words(MAIN_WORD, 2, 20) if has_link else ""
        return f"<{tag}>{self._words(MAIN_WORD, 1, 300)}{link}</{tag}>"

    def headline(self) -> str:
        return f"<h1>{self._words(MAIN_WORD, 1, 16)}</h1>"

    def title(self) -> str:
        return self.headline() if self._random.random() < 0.7 else ""

    def prose(self) -> str:
        return "".join(self._paragraph() for _ in range(self._random.randint(1, 6)))

    def long(self) -> str:
        return f"<p>{self._words(MAIN_WORD, 30, 200)}</p>"

    def table(self) -> str:
        cells = (f"<td>{self._words(MAIN_WORD, 1, 9)}" for _ in range(2))
        return f"<table><tr>{''.join(cells)}</table>"

    def label(self) -> str:
        return self._words(_OTHER_WORD, 1, 5)

    def note(self) -> str:
        return self._words(_OTHER_WORD, 2, 30)

    def blurb(self) -> str:
        return f"<p>{self._words(_OTHER_WORD, 3, 200)}</p>"

    def remarks(self) -> str:
        return "".join(
            f"<div>{self.blurb()}</div>" for _ in range(self._random.randint(1, 4))
        )

    def links(self) -> str:
        return " | ".join(
            self._link(_OTHER_WORD) for _ in range(self._random.randint(2, 8))
        )

    def menu(self) -> str:
        entries = (
            f"<li>{self._link(_OTHER_WORD)}" for _ in range(self._random.randint(2, 5))
        )
        return f"<ul>{''.join(entries)}</ul>"


def generate_example_pages(pages_per_layout: int = 30, seed: int = 42) -> list[str]:
    """Generate pages totalling a few thousand blocks. ``MAIN_WORD`` marks main-content blocks."""
    return list(map(_PageGenerator(seed).fill, _LAYOUTS * pages_per_layout))
