"""Constants shared by extraction and search.

The regular expressions are Java patterns, evaluated by Spark's built-in
``rlike``, ``regexp_extract``, ``regexp_extract_all`` and ``regexp_replace``.
"""

# The eight crew roles read from a film infobox, in output order.
ROLES = (
    "director",
    "producer",
    "screenplay",
    "writer",
    "story",
    "music",
    "cinematography",
    "editing",
)

# Fields of a search document, in stored order.
SEARCH_FIELDS = ("title", "director", "producer", "screenplay", "movie_cast")

# The crew roles that become search fields.
INDEXED_ROLES = ("director", "producer", "screenplay")

# Search clause kinds and occurrences accepted in a request.
CLAUSE_KINDS = ("term", "wildcard", "regex", "fuzzy", "range", "all")
OCCURS = ("must", "should", "must_not")

# Film test: the infobox opener, any case, any run of spaces before "film".
OPENER = r"(?i)\{\{Infobox *film"

# The first film infobox: everything after the opener line up to a line that
# starts with an apostrophe (the bold lead sentence), a line of one space, or
# the end of the page.  Group 1 is the block, group 2 the terminator.
BLOCK = r"(?is)\{\{Infobox *film[^\n]*(.*?)(\n'|\n \n|\z)"

# A page from its first film infobox on.
FROM_INFOBOX = r"(?is)(\{\{Infobox *film.*)"

# Markup removed from a block before reading credits: comments and references.
NOISE = r"(?is)<!--.*?-->|<ref[^>]*/>|<ref[^>]*>.*?</ref>"

# A "| role = value" line; group 1 is the role key, group 2 the value.  Role
# names match as prefixes ("| Writers =" is writer) and only at a line start.
INLINE = r"(?imd)^ *\| *(" + "|".join(ROLES) + r")[^=\n]*=([^\n]*)"

# A multi-line plain list for one role; group 1 is the list body up to "}}".
PLAINLIST_TEMPLATE = r"(?is)\n *\| *{role}[^=\n]*=[^\n]*plain *list[^\n|]*\|?(.*?)\}}\}}"

# A value that opens a plain list, which the inline reader leaves alone.
PLAINLIST_MARK = r"(?i)plain *list"

# Line breaks inside a credit value.
BREAK_TAG = r"(?i)<br */?>"
BREAK = r"(?i)<br */?>|\n"

# A wiki link; group 1 is the displayed name (label after the first pipe,
# else the target).
LINK = r"\[\[(?:[^\[\]|]*\|)?([^\[\]]*)\]\]"

# A wiki link with a label of its own; group 1 is the target, group 2 the label.
PIPED_LINK = r"\[\[([^\[\]|]*)\|([^\[\]]*)\]\]"

# A wiki link; group 1 is the title it leads to, without the section.
LINK_TARGET = r"\[\[([^\[\]|#]*)[^\[\]]*\]\]"

# A redirect page; group 1 is the title it leads to.
REDIRECT = r"(?i)^ *#redirect *\[\[([^\[\]|#]*)[^\[\]]*\]\]"

# A cast mention "First Last as First Last" in text reduced to letters,
# digits and single spaces; group 1 is the actor, group 2 the character.
MENTION = r"([A-Z][A-Za-z]* [A-Z][A-Za-z]*) as ([A-Z][A-Za-z]* [A-Z][A-Za-z]*)"
NON_ALNUM = r"[^A-Za-z0-9]+"

# The cast section: the lines after a "== Cast ==" heading up to the first
# empty line.  Group 1 starts with the heading's line break.
CAST_SECTION = r"(?imd)^[ \t]*==(?: cast |cast)==[ \t]*$((?:\n[^\n]+)*+)"

# The alphabet of the digest variant: everything else becomes one space.
CLEAN = r"[^a-z0-9|()*=]+"

# Digest fragments: the name field through the next pipe, a role through the
# next closing bracket.
DIGEST_NAME = r"(?i)name *=[^|]*\|"
DIGEST_ROLE_TEMPLATE = r"(?i){role} *=[^\]]*\]"
