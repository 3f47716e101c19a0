"""Boilerplate hints derived from markup. The model learns a weight for each hint."""

# Tags and class, id or role keywords that commonly identify each type of page section.
_MARKUP_HINTS = {
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip "
    "toolbar topbar topnav",
    "header": "header masthead",
    "footer": "colophon contentinfo copyright foot footer imprint legal",
    "side": "aside complementary popular rail recommended related share sharing side sidebar "
    "social tags teaser trending widget widgets",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice "
    "notification overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts banner promo promotion "
    "sponsor sponsored",
    "form": "form login newsletter search signup subscribe subscription",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond "
    "responses",
    "credit": "author byline meta",
}
_HINT_BY_WORD = {
    word: hint for hint, words in _MARKUP_HINTS.items() for word in words.split()
}


def get_boilerplate_hint(*words: str) -> str | None:
    """Return the boilerplate type suggested by an element's tag and names, if any."""
    hints = [_HINT_BY_WORD[word] for word in words if word in _HINT_BY_WORD]
    return min(hints, key=lambda hint: hint == "header", default=None)
