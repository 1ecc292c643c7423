"""Classify HTML elements into page zones by tag, role, class and id."""

import re
from enum import IntEnum

# Tags and ARIA roles that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary dialog alertdialog alert search menu".split()
)

# Keywords in class names and ids that indicate boilerplate, a page or article header, and the article itself.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination pager toolbar topbar footer foot copyright legal sidebar side aside rail widget
    related recommended trending popular teaser comment comments reply replies respond discussion disqus cookie cookies
    consent gdpr notice alert popup modal overlay newsletter subscribe signup login search share sharing social
    skip werbung anzeige kommentar kommentare commentaire commentaires comentario comentarios publicidad""".split()
)
_BOILERPLATE_WORDS |= {
    form.format(word)
    for word in _BOILERPLATE_WORDS
    for form in "main{} site{} sub{} top{} {}area {}bar {}box {}form {}links {}list {}slot {}unit {}wrapper".split()
}
_HEADER_WORDS = frozenset("header head masthead".split())
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Names containing these words describe a layout, topic or state (e.g. "has-sidebar", "menu-open") and are ignored.
_MODIFIER_WORDS = frozenset(
    "has with without no and layout tag category open closed enabled disabled".split()
)

# Boilerplate keywords that more likely describe a section's topic when used in an id inside an article.
_SUBJECT_WORDS = frozenset(
    "legal copyright search social popular side foot rail".split()
)

# Headings that start a comments section, and headings that start an ad or a list of related pages.
_COMMENTS_HEADING = re.compile(
    r"(?:[0-9]+ |readers?'? )?(?:comments?|replies|responses|kommentare|commentaires|comentarios)(?: \([0-9]+\))?:?"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_INSET_HEADING = re.compile(
    r"(?i)(?:related|popular|more) (?:articles|posts|stories)|advertisement|sponsored"
)

_ATTRIBUTE = re.compile(
    r"""([^\s"'=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Zone(IntEnum):
    """The page region that text belongs to, according to the markup.

    ``MAIN`` contains the article but may include other content. ``FURNITURE`` is boilerplate. ``FRAME`` is a header or
    form, treated as boilerplate unless an article is declared inside it, e.g. when a form wraps the whole page.
    """

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    FRAME = 3
    FURNITURE = 4
    HIDDEN = 5


def is_comments_heading(heading: str) -> bool:
    """Return whether the heading starts a comments section."""
    return bool(_COMMENTS_HEADING.fullmatch(heading))


def is_boilerplate_heading(heading: str) -> bool:
    """Return whether the heading starts a boilerplate section, regardless of its markup."""
    return is_comments_heading(heading) or bool(_INSET_HEADING.fullmatch(heading))


def classify_zone(
    parent: Zone, tag: str, attributes: str, is_wrapper: bool = False
) -> Zone:
    """Return an element's zone given its parent's zone. Boilerplate keywords are ignored for article wrappers."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attrs.get("style", ""))
    )
    if is_hidden or parent == Zone.HIDDEN:
        return Zone.HIDDEN

    role = attrs.get("role", "").lower()
    id_words = _tokenize_names(attrs.get("id", ""))
    words = _tokenize_names(attrs.get("class", "")) | (
        id_words - _SUBJECT_WORDS if parent == Zone.ARTICLE else id_words
    )
    if is_wrapper:
        words = words - _BOILERPLATE_WORDS
    if "main" in (tag, role):
        return Zone.ARTICLE if parent == Zone.ARTICLE else Zone.MAIN
    if (
        parent == Zone.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return Zone.FURNITURE
    if "article" in (tag, role) or attrs.get("itemprop") == "articleBody":
        return Zone.ARTICLE
    if tag == "form":
        return Zone.FRAME
    if parent in (Zone.MAIN, Zone.ARTICLE):
        return parent
    if (tag == "header" or words & _HEADER_WORDS) and not words & (
        _ARTICLE_WORDS - {"main", "content"}
    ):
        return Zone.FRAME
    return Zone.MAIN if words & _ARTICLE_WORDS else parent


def _tokenize_names(names: str) -> set[str]:
    token_sets = (
        {word.lower() for word in _NAME_WORD.findall(name)} for name in names.split()
    )
    return set().union(
        *(
            tokens
            for tokens in token_sets
            if len(tokens) <= 4 and _MODIFIER_WORDS.isdisjoint(tokens)
        )
    )
