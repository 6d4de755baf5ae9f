"""Generate synthetic training pages for the block labeller by filling random layouts with corpus text.

A crawl provides labels only for pages with explicit article markup. These layouts cover the other cases: regions
identified by class name, pages with no semantic hints, boilerplate inside the article, and misleading wrapper names.
Most boilerplate is sampled from the same text as the article, so the labeller learns structure rather than language.
"""

from html import escape
from random import Random

from gistmill.llm.html_blocks import HINTS

# Tags generated for each page region, and common boilerplate phrases.
_TAGS = dict(
    header="header",
    menu="nav",
    footer="footer",
    sidebar="aside",
    form="form",
    comments="section",
)
_PARAGRAPH_TAGS = ("p", "p", "p", "p", "p", "div", "br")
_BOILERPLATE_PHRASES = (
    "We use cookies to improve your experience. By continuing you accept our privacy policy.",
    "Subscribe to our newsletter",
    "All rights reserved.",
    "Advertisement",
    "Related articles",
    "Share this article",
    "Leave a reply",
)


class LayoutGenerator:
    """Generates random pages from the words in ``texts``."""

    def __init__(self, texts: list[str], seed: int = 0):
        self._random = rng = Random(seed)
        filler = [
            "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9)))
            for _ in range(3000)
        ]
        self._words = [word for text in texts for word in text.split()] + filler
        self._main: list[str] = []
        self._style, self._in_article = "tags", False

    def page(self) -> tuple[str, str]:
        """Generate a full page and return its HTML and main text."""
        self._main, self._style = [], self._random.choice(
            ("tags", "tags", "classes", "classes", "mixed", "bare")
        )
        top = (
            self._some(0.3, self._notice)
            + self._some(0.6, self._header)
            + self._some(0.7, self._menu)
        )
        main_column, self._in_article = self._some(0.25, self._advert, self._menu), True
        main_column, self._in_article = (
            main_column + self._some(0.95, self._article),
            False,
        )
        main_column += self._some(
            0.25, self._sidebar, self._advert, self._form
        ) + self._some(0.45, self._comments)
        if self._chance(0.5):
            main_column = (
                f"<main>{main_column}</main>"
                if self._style == "tags"
                else self._part("content", main_column)
            )
        columns = [main_column, self._some(0.5, self._sidebar)]
        self._random.shuffle(columns)
        template = (
            "<table><tr><td>{}<td>{}<tr><td>{}</table>"
            if self._chance(0.1)
            else "{}{}{}"
        )
        body = (
            top
            + template.format(*columns, self._some(0.85, self._footer))
            + self._some(0.2, self._notice)
        )
        if self._chance(0.3):
            start_tag = self._random.choice(
                (
                    "div",
                    "div",
                    "div",
                    "form",
                    "div class='has-sidebar'",
                    "div id='nav-open'",
                )
            )
            body = f"<{start_tag}>{body}</{start_tag.split()[0]}>"
        return (
            f"<html><body>{body}</body></html>" if self._chance(0.9) else body
        ), "\n".join(self._main)

    def fragment(self) -> tuple[str, str]:
        """Generate a fragment containing only a short article and return its HTML and main text."""
        self._main, self._style = [], self._random.choice(("tags", "classes", "bare"))
        body = self._some(0.4, lambda: self._kept("h1", 1, 9))
        paragraph_tag = self._random.choice(_PARAGRAPH_TAGS)
        body += "".join(
            self._kept(paragraph_tag, 1, 60) for _ in range(self._random.randint(1, 4))
        )
        body = self._random.choice(
            (body, f"<article>{body}</article>", self._part("content", body))
        )
        return f"<body>{body}</body>" if self._chance(0.7) else body, "\n".join(
            self._main
        )

    def _article(self) -> str:
        title = self._some(
            0.9,
            lambda: self._kept(self._random.choice(("h1", "h1", "h1", "h2")), 1, 14),
        )
        if self._style != "bare" and self._chance(0.25):
            title += f"<p class='{self._random.choice(('byline', 'post-meta'))}'>{self._prose(2, 8)}</p>"
        if self._style == "tags" and self._chance(0.3):
            title = f"<header>{title}</header>"
        sections = [
            self._section() for _ in range(self._random.choice((1, 1, 1, 2, 4)))
        ]
        wrapper = self._random.choice(
            ("{}", "{}", "{}", "<section>{}</section>", "<div>{}</div>")
        )
        body = "".join(map(wrapper.format, sections))
        body = self._part("content", body) if self._chance(0.3) else body
        if self._style != "bare":
            body += self._some(0.12, self._sidebar, self._footer, self._comments)
        if self._chance({"tags": 0.85, "mixed": 0.5}.get(self._style, 0)):
            misleading_class = self._some(
                0.1,
                lambda: self._random.choice(("has-comments", "topic-social", "no-ads")),
            )
            return f"<article class='{misleading_class}'>{title}{body}</article>"
        return (
            self._part("content", title + body) if self._chance(0.9) else title + body
        )

    def _section(self) -> str:
        paragraph_tag = self._random.choice(_PARAGRAPH_TAGS)
        parts = []
        for _ in range(self._random.choice((1, 2, 3, 5, 9))):
            parts.append(
                self._some(
                    0.12,
                    lambda: self._kept(self._random.choice(("h2", "h3", "h4")), 1, 8),
                )
            )
            parts.append(
                self._kept(paragraph_tag, 1, 12)
                if self._chance(0.15)
                else self._kept(paragraph_tag, 12, 160)
            )
            parts.append(self._some(0.15, self._insert))
            if self._style != "bare":
                parts.append(
                    self._some(
                        0.04, self._advert, self._sidebar, self._form, self._notice
                    )
                )
        return "".join(parts)

    def _insert(self) -> str:
        prefix, tag, suffix = self._random.choice(
            (
                ("<ul>", "li", "</ul>"),
                ("<ol>", "li", "</ol>"),
                ("<dl>", "dd", "</dl>"),
                ("<table><tr>", "td", "</table>"),
                ("<table><tr>", "th", "</table>"),
                ("<blockquote>", "p", "</blockquote>"),
                ("<figure>", "figcaption", "</figure>"),
                ("", "blockquote", ""),
                ("", "pre", ""),
            )
        )
        return (
            prefix
            + "".join(self._kept(tag, 1, 30) for _ in range(self._random.randint(1, 4)))
            + suffix
        )

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._draw_words(min_words, max_words)
        self._main.append(" ".join(words))
        words = list(map(escape, words))
        if len(words) > 6 and self._chance(0.25):
            link_end = self._random.randint(2, min(len(words) // 2, 12))
            words[1:link_end] = [f"<a href='/'>{' '.join(words[1:link_end])}</a>"]
        return (
            f"<br>{' '.join(words)}<br>"
            if tag == "br"
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def _header(self) -> str:
        tag = self._random.choice(("h1", "div", "p"))
        return self._part(
            "header",
            f"<{tag}>{self._prose(1, 4)}</{tag}>"
            + self._some(0.4, self._note, self._menu),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _footer(self) -> str:
        legal_notice = self._random.choice(
            (
                "&copy; {}",
                "<p>&copy; {}</p>",
                "<table><tr><td>&copy; {}</table>",
                "<p>{}</p>",
            )
        )
        legal_notice = legal_notice.format(self._prose(2, 30))
        return self._part(
            "footer",
            self._some(0.4, lambda: self._links(1, 3), self._note) + legal_notice,
        )

    def _sidebar(self) -> str:
        content = self._some(
            0.6, lambda: self._links(2, 10), self._note
        ) or self._links(1, 8)
        if self._style != "bare":
            content += self._some(0.3, lambda: f"<p>{self._prose(15, 80)}</p>")
        return self._part(
            "sidebar",
            self._some(0.6, lambda: f"<h3>{self._prose(1, 3)}</h3>") + content,
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._note()
            + self._some(0.6, lambda: f"<button>{self._prose(1, 2)}</button>"),
        )

    def _advert(self) -> str:
        text = self._prose(1, 30)
        return self._part(
            "advert",
            self._random.choice((text, f"<a href='/'>{text}</a>", self._note())),
        )

    def _form(self) -> str:
        fields = f"<label>{self._prose(1, 4)}</label><input><button>{self._prose(1, 2)}</button>"
        return self._part("form", self._some(0.6, self._note) + fields)

    def _comments(self) -> str:
        has_class = self._style != "bare" and self._chance(0.7)
        tag = self._random.choice(
            ("div", "div", "li", "article" if self._style == "tags" else "div")
        )
        comments = [self._some(0.7, lambda: f"<h3>{self._prose(1, 3)}</h3>")]
        for _ in range(self._random.choice((1, 2, 3, 7))):
            author = self._some(
                0.6 if has_class else 1,
                lambda: f"<div><a href='/'>{self._prose(1, 2)}</a></div>",
            )
            comments.append(
                f"<{tag} class='{'comment' * has_class}'>{author}<p>{self._prose(4, 90)}</p></{tag}>"
            )
        return self._part("comments", "".join(comments))

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a href='/'>{self._prose(min_words, max_words)}</a>"
            for _ in range(self._random.randint(1, 7))
        ]
        if self._chance(0.6):
            return f"<ul><li>{'<li>'.join(links)}</ul>"
        tag = self._random.choice(("div", "div", "p", "td"))
        row = self._random.choice((" | ", " ", "<br>", f"</{tag}><{tag}>")).join(links)
        return (
            f"<table><tr><td>{row}</table>" if tag == "td" else f"<{tag}>{row}</{tag}>"
        )

    def _note(self) -> str:
        return f"<p>{self._random.choice(_BOILERPLATE_PHRASES) if self._chance(0.3) else self._prose(3, 35)}</p>"

    def _part(self, region: str, content: str) -> str:
        style = (
            self._random.choice(("tags", "classes"))
            if self._style == "mixed"
            else self._style
        )
        if not self._in_article and self._chance(0.15):
            style = "bare"
        tag = _TAGS.get(region, "div") if style == "tags" else "div"
        has_class = style != "bare" and (tag in ("div", "section") or self._chance(0.3))
        class_name = self._random.choice(HINTS[region].split()) + self._random.choice(
            ("", "", "", "-box", "-content")
        )
        return f"<{tag} class='{class_name * has_class}'>{content}</{tag}>"

    def _prose(self, min_words: int, max_words: int) -> str:
        return escape(" ".join(self._draw_words(min_words, max_words)))

    def _draw_words(self, min_words: int, max_words: int) -> list[str]:
        n_words = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(len(self._words) - n_words)
        *words, last_word = self._words[start : start + n_words]
        return [*words, last_word + "." * self._chance(0.85 if n_words > 10 else 0.3)]

    def _some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
