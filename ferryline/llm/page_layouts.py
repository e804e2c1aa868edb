"""Generate labelled training pages by filling random layouts with words from a real page.

An unlabelled corpus only provides training signal for its own well-marked layouts. Synthetic pages
add sidebars, notices, forms, comments, non-semantic markup, and misleading class names and ids.
"""

import html
import random
import re

# Wrapper class names that describe which page chrome is present and where it is placed.
_LAYOUT_CLASS_NAMES = ["content-sidebar-wrap", "page right-sidebar", "site nav-left"]
# Maps each page part to its semantic tag and commonly used class names.
PAGE_PARTS = {
    "menu": (
        "nav",
        ["nav", "menu", "main-menu", "navbar", "breadcrumbs", "links", "top"],
    ),
    "header": (
        "header",
        ["header", "site-header", "masthead", "topbar", "head", "brand"],
    ),
    "footer": ("footer", ["footer", "site-footer", "pageFooter", "bottom", "colophon"]),
    "sidebar": (
        "aside",
        ["sidebar", "side", "widget-area", "right-rail", "secondary", "extra"],
    ),
    "notice": (
        "div",
        ["cookie-notice", "consent", "alert", "banner", "notice", "message"],
    ),
    "advert": (
        "div",
        ["ad", "advert", "ad-slot", "sponsored", "promo", "sponsored-content"],
    ),
    "form": ("form", ["newsletter", "subscribe", "search", "login", "box"]),
    "related": ("aside", ["related", "related-posts", "share", "more", "recommended"]),
    "comments": (
        "section",
        ["comments", "comment-list", "discussion", "post-comments", "thread"],
    ),
    "comment": ("article", ["comment", "comment-body", "reply", "item", "post"]),
    "article": (
        "article",
        ["article", "post", "entry", "story", "content", "post has-comments"],
    ),
    "body": (
        "div",
        ["article-body", "entry-content", "text", "prose", "copy", "inner"],
    ),
    "main": ("main", ["main", "content", "primary", "container", "main-content"]),
    "wrapper": (
        "div",
        [*["wrapper", "page", "container", "row"] * 4, *_LAYOUT_CLASS_NAMES],
    ),
}
# Boilerplate keywords that also appear in article markup, as topic or widget names.
_BOILERPLATE_TOPICS = (
    "side search social legal cookie rail alert menu share header foot notice responses"
).split()
_WIDGET_CLASS_NAMES = (
    "widget widget widget-container widget-inner overlay banner-block share".split()
)
# Cap the word length so that text without spaces is still split into chunks.
_WORD_PATTERN = re.compile(r"\S{1,20}")


class SyntheticLayout:
    """Generates one random page, collecting its main content in ``blocks``."""

    def __init__(self, text: str, seed: int) -> None:
        self.words = _WORD_PATTERN.findall(text) or ["word"]
        self.dice = random.Random(seed)
        self.style = self.dice.choice(["semantic", "named", "anonymous", "mixed"])
        self.busy = self.dice.choice([1] * 8 + [0.4, 0])
        self.openings: dict[str, tuple[str, str]] = {}
        self.blocks: list[str] = []
        self.prefix = f"{self.coined()}-" if self.chance(0.2) else ""
        self.boxes_each_block = self.chance(0.06)
        self.box = f"{self.coined()}-{self.dice.choice(_WIDGET_CLASS_NAMES)}"
        self.inset_share = self.dice.choice([0, 0, 0.3])

    def page(self) -> tuple[str, str]:
        """Generate the page and return its HTML and main text."""
        top = self.some(self.header, self.menu, self.notice, self.advert)
        main_column = self.some(self.menu, self.advert, share=0.15)
        main_column += self.article() if self.chance(0.95) else self.some(self.menu)
        build_follow_up = self.comments if self.blocks else self.related
        main_column += self.some(
            build_follow_up, self.related, self.form, self.advert, share=0.4
        )
        columns = [self.maybe_in("main", main_column), self.some(self.sidebar)]
        self.dice.shuffle(columns)
        if self.chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        bottom = self.some(self.footer, share=0.85) + self.some(self.notice, share=0.2)
        body = self.maybe_in(
            "wrapper", top + self.maybe_in("wrapper", "".join(columns)) + bottom
        )
        if self.chance(0.08):
            body = f"<form><input type=hidden>{body}</form>"
        return f"<html><body>{body}</body></html>", "\n\n".join(self.blocks)

    def article(self) -> str:
        if self.chance(0.03 if self.busy else 0.5):
            single_block = self.block(
                self.dice.choice(["p", "div", "span"]), 1, 30, "."
            )
            return self.maybe_in("article", single_block, 1 if self.busy else 0.3)
        title = (
            self.block(self.dice.choice(["h1"] * 4 + ["h2"]), 1, 12)
            if self.chance(0.9)
            else ""
        )
        if self.chance(0.15):
            title = f'<header class="entry-header">{title}</header>'
        paragraph_tag = self.dice.choice(
            ["p"] * 8 + ["div", 'div class="para"', 'p class="t"']
        )
        sections = [
            self.run(paragraph_tag) for _ in range(self.dice.choice([1, 1, 1, 2, 3]))
        ]
        if self.chance(0.25):
            sections = [self.section(section) for section in sections]
        elif self.chance(0.15):
            title = self.boxed(title) if self.chance(0.4) else title
            sections = [self.boxed(section) for section in sections]
        elif self.chance(0.3):
            sections = [self.part("body", section) for section in sections]
        body = "".join(
            section + self.some(self.advert, share=0.2) for section in sections
        )
        body += self.some(
            self.related, self.comments, self.form, self.footer, share=0.15
        )
        if self.chance(0.1):
            return title + self.part("article", body)
        return self.maybe_in("article", title + body, 0.85 if self.busy else 0.5)

    def boxed(self, inner_html: str) -> str:
        """Wrap article content in a widget container, as page builders do."""
        return f'<div class="{self.box}">{inner_html}</div>'

    def section(self, inner_html: str) -> str:
        """Randomly wrap article content in a section, which may have a topic-based id."""
        topic = "-".join(
            self.dice.sample([self.coined(), self.dice.choice(_BOILERPLATE_TOPICS)], 2)
        )
        tag = self.dice.choice(["section", "section", "div"])
        id_attr = self.dice.choice(["", f' id="{topic}"', f' id="{topic}"'])
        return (
            f"<{tag}{id_attr}>{inner_html}</{tag}>" if self.chance(0.8) else inner_html
        )

    def run(self, paragraph_tag: str) -> str:
        max_words = self.dice.choice([12, 40, 80, 200])
        parts = [self.block(paragraph_tag, 4, max_words, ".")]
        for _ in range(self.dice.choice([0, 1, 2, 3, 5, 8])):
            kind = self.dice.choice(
                ["p"] * 14 + ["short"] * 3 + "h2 ul quote table ad ad".split()
            )
            if kind == "h2":
                parts += [
                    self.block("h2", 1, 8),
                    self.block(paragraph_tag, 4, max_words, "."),
                ]
            elif kind == "ul":
                parts.append(
                    f"<ul>{''.join(self.block('li', 1, 15) for _ in range(3))}</ul>"
                )
            elif kind == "quote":
                quote = self.block(
                    self.dice.choice(["p", "pre", "blockquote"]), 3, 40, "."
                )
                parts.append(
                    f"<blockquote>{quote}</blockquote>" if quote[:3] == "<p>" else quote
                )
            elif kind == "table":
                rows = (
                    f"<tr>{self.block('td', 1, 5)}{self.block('td', 1, 9)}</tr>"
                    for _ in "ab"
                )
                parts.append(f"<table>{''.join(rows)}</table>")
            elif kind == "ad":
                builders = [self.advert] * 3 + [
                    self.related,
                    self.form,
                    self.sidebar,
                    self.notice,
                ]
                parts.append(self.dice.choice(builders)())
            else:
                parts.append(
                    self.block(
                        paragraph_tag, 1, 4 if kind == "short" else max_words, "."
                    )
                )
        return "".join(parts)

    def block(
        self, start_tag: str, min_words: int, max_words: int, suffix: str = ""
    ) -> str:
        words = self.text(min_words, max_words, suffix).split()
        self.blocks.append(html.unescape(" ".join(words)))
        if self.chance(0.01):
            words = [f'<a href="/">{" ".join(words)}</a>']
        elif len(words) > 3 and self.chance(0.25):
            pos = self.dice.randrange(len(words) - 1)
            link_end = pos + self.dice.randint(1, min(8, len(words) // 2))
            words[pos:link_end] = [f'<a href="/">{" ".join(words[pos:link_end])}</a>']
        elif len(words) > 3 and self.chance(self.inset_share):
            pos = self.dice.randrange(len(words))
            if self.chance(0.5):
                class_name = self.dice.choice(PAGE_PARTS["advert"][1])
                words.insert(
                    pos, f'<span class="{class_name}">{self.text(1, 12)}</span>'
                )
            else:
                class_name = f"{self.dice.choice(_BOILERPLATE_TOPICS)}-{self.coined()}"
                words[pos] = f'<span class="{class_name}">{words[pos]}</span>'
        element = f"<{start_tag}>{' '.join(words)}</{start_tag.split()[0]}>"
        should_wrap = self.boxes_each_block and start_tag not in ("li", "td")
        return self.boxed(f"<div>{element}</div>") if should_wrap else element

    def menu(self) -> str:
        return self.part("menu", self.links(1, 2))

    def header(self) -> str:
        template = self.dice.choice(
            ["<h1>{}</h1>", "<div>{}</div>", '<a href="/">{}</a>', "<p>{}</p>"]
        )
        tagline = f"<p>{self.text(3, 12)}</p>" if self.chance(0.3) else ""
        return self.part(
            "header", template.format(self.text(1, 3)) + tagline + self.some(self.menu)
        )

    def footer(self) -> str:
        line = ("&copy; " if self.chance(0.6) else "") + self.text(3, 30, ".")
        return self.part("footer", self.some(self.menu, share=0.4) + self.loose(line))

    def sidebar(self) -> str:
        about_html = f"<h3>{self.text(1, 3)}</h3>" if self.chance(0.7) else ""
        num_paragraphs = self.dice.choice([1, 2, 3] * 3 + [25])
        about_html += "".join(
            f"<p>{self.text(8, 80, '.')}</p>" for _ in range(num_paragraphs)
        )
        widgets = self.some(self.related, self.advert, self.form)
        return self.part("sidebar", (about_html if self.chance(0.6) else "") + widgets)

    def notice(self) -> str:
        action = self.dice.choice(
            ["", "<button>OK</button>", f" <a>{self.text(1, 3)}</a>"]
        )
        return self.part("notice", self.loose(self.text(6, 45, ".") + action))

    def advert(self) -> str:
        text = self.text(1, 30, ".")
        return self.part(
            "advert", self.loose(f"<a>{text}</a>" if self.chance(0.4) else text)
        )

    def form(self) -> str:
        fields = (
            f"<label>{self.text(1, 3)}</label><input><button>{self.text(1, 2)}</button>"
        )
        description = f"<p>{self.text(4, 30, '.')}</p>" if self.chance(0.6) else ""
        inner_html = description + fields
        return self.part(
            "form", f"<form>{inner_html}</form>" if self.chance(0.6) else inner_html
        )

    def related(self) -> str:
        heading = f"<h3>{self.text(1, 3)}</h3>" if self.chance(0.6) else ""
        teasers = (
            f'<div><h4><a href="/">{self.text(3, 9)}</a></h4><p>{self.text(8, 30, ".")}</p></div>'
            for _ in range(3)
        )
        inner_html = "".join(teasers) if self.chance(0.25) else self.links(1, 9)
        return self.part("related", heading + inner_html)

    def comments(self) -> str:
        author = self.dice.choice(
            ["<b>{1}</b>", "<div>{1}</div>", "<a>{1}</a>", "<h4>{1}", ""]
        )
        template = author + "<p>{0}</p>"
        max_words = self.dice.choice([15, 50, 150])
        comments = [
            template.format(self.text(3, max_words, "."), self.text(1, 3))
            for _ in range(self.dice.randint(1, 7))
        ]
        if self.chance(0.2):
            comments = [
                "<ol>",
                *[f"<li>{comment}</li>" for comment in comments],
                "</ol>",
            ]
        elif self.chance(0.8):
            comments = [self.part("comment", comment) for comment in comments]
        heading = f"<h3>{self.text(1, 2)}</h3>" if self.chance(0.6) else ""
        return self.part(
            "comments", heading + "".join(comments) + self.some(self.form, share=0.3)
        )

    def links(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a>{self.text(min_words, max_words)}</a>"
            for _ in range(self.dice.randint(2, 5))
        ]
        if self.chance(0.5):
            return self.dice.choice([" ", " | "]).join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def part(self, part_name: str, inner_html: str) -> str:
        """Wrap HTML as a page part, reusing that part's tag and attribute across the page."""
        if part_name not in self.openings:
            tag, class_names = PAGE_PARTS[part_name]
            styles = ["semantic", "named", "anonymous"]
            style = self.dice.choice(styles) if self.style == "mixed" else self.style
            value = self.prefix + self.dice.choice(class_names)
            if style == "anonymous":
                value = f"x{self.dice.randrange(999)}" if self.chance(0.7) else ""
            elif (
                style == "semantic"
                and tag not in ("div", "section")
                and self.chance(0.6)
            ):
                value = ""
            key = "id" if part_name != "comment" and self.chance(0.2) else "class"
            self.openings[part_name] = (
                tag if style == "semantic" else "div"
            ), f'{key}="{value}"'
        tag, attribute = self.openings[part_name]
        return f"<{tag} {attribute}>{inner_html}</{tag}>"

    def maybe_in(self, part_name: str, inner_html: str, share: float = 0.5) -> str:
        return self.part(part_name, inner_html) if self.chance(share) else inner_html

    def loose(self, text: str) -> str:
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def some(self, *builders, share: float = 0.6) -> str:
        shuffled = self.dice.sample(builders, len(builders))
        return "".join(build() for build in shuffled if self.chance(share * self.busy))

    def text(self, min_words: int, max_words: int, suffix: str = "") -> str:
        words = self.dice.choices(self.words, k=self.dice.randint(min_words, max_words))
        return html.escape(" ".join(words) + (suffix if self.chance(0.85) else ""))

    def coined(self) -> str:
        """Generate a random word to simulate a site-specific identifier."""
        return "".join(self.dice.choices("bdgkmprtaeiou", k=7))

    def chance(self, share: float) -> bool:
        return self.dice.random() < share
