"""HTML parsing and URL helpers built on the standard library only, independent of the code under test."""

import re
from html.parser import HTMLParser
from urllib.parse import parse_qs

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}

# Regex from RFC 3986, appendix B, with the scheme restricted to valid scheme syntax.
URL_PARTS_PATTERN = re.compile(
    r"([a-zA-Z][a-zA-Z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


class Node:
    def __init__(self, tag, attributes=()):
        self.tag, self.children = tag, []
        self.attributes = {name: value or "" for name, value in attributes}

    def get(self, name, default=None):
        return self.attributes.get(name, default)

    def all(self, *tags):
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                matches += [child] * (child.tag in tags) + child.all(*tags)
        return matches

    def hrefs(self):
        return [
            anchor.get("href")
            for anchor in self.all("a")
            if anchor.get("href") is not None
        ]

    def content(self):
        visible = (
            child
            for child in self.children
            if isinstance(child, str) or child.tag not in ("script", "style")
        )
        return "".join(
            child if isinstance(child, str) else child.content() for child in visible
        )

    def text(self):
        return self.content().strip()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node(None)]

    def handle_starttag(self, tag, attributes):
        node = Node(tag, attributes)
        self.path[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def resolve_url(base, href):
    """Resolve `href` against the base URL, following RFC 3986, section 5.2."""
    scheme, host, path, query, _ = URL_PARTS_PATTERN.fullmatch(base).groups("")
    ref_scheme, ref_host, ref_path, ref_query, fragment = URL_PARTS_PATTERN.fullmatch(
        href
    ).groups("")
    if ref_scheme or ref_host:
        return (
            (ref_scheme or scheme)
            + ref_host
            + _remove_dot_segments(ref_path)
            + ref_query
            + fragment
        )
    if not ref_path:
        return scheme + host + path + (ref_query or query) + fragment
    merged_path = (
        ref_path
        if ref_path.startswith("/")
        else f"{path.rpartition('/')[0]}/{ref_path}"
    )
    return scheme + host + _remove_dot_segments(merged_path) + ref_query + fragment


def _remove_dot_segments(path):
    output = ""
    while path.startswith("/"):
        segment = re.match("/[^/]*", path).group()
        path = path[len(segment) :]
        if segment in ("/.", "/.."):
            path = path or "/"
            output = output.rpartition("/")[0] if segment == "/.." else output
        else:
            output += segment
    return output + path


def get_query_param(params, name):
    return parse_qs(params).get(name, [None])[0]


def get_id_param(url):
    return get_query_param(url.partition("#")[0].partition("?")[2], "id")
