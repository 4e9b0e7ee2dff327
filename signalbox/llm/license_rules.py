"""Signature rules for license detection.

Patterns match whole words in normalized text, which is lowercased with each run of punctuation and
whitespace collapsed to one space: ``CC BY-SA 4.0`` becomes ``cc by sa 4 0``. Each signature is a
``(label, keywords, pattern)`` tuple. The keywords act as a prefilter: a pattern only runs on texts
that contain one of them as a whole word, so every match must include a keyword.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A license detection rule.

    A rule without a label is never reported; it only suppresses the detections within its match.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    kind: str
    # From 0 to 100. Resolves overlapping matches; the detection's confidence is priority / 100.
    priority: int


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_SPDX = "spdx license identifier"
_CC_URL = "creativecommons org licenses"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives?)(?: works)?"
_GPL = f"general public {_LICENSE}"
_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_OSI = "opensource org licenses?"
_GRANTED = "(?:licen[cs]ed|released|distributed|published|available|provided)"

_NEGATION_PATTERNS = (
    (
        None,
        "gpl lgpl agpl",
        f"(?:not|never|no longer) {_GRANTED} under (?:the )?(?:gnu )?[la]?gpl",
    ),
    (None, "general", f"(?:not|never|no longer) {_GRANTED} under the (?:gnu )?{_GPL}"),
    (
        None,
        "mit bsd apache",
        f"(?:not|no longer) {_GRANTED} under the (?:mit|bsd|apache) {_LICENSE}",
    ),
    (
        None,
        "commons",
        f"(?:not|no longer) {_GRANTED} under (?:a |any )?creative commons",
    ),
    (None, "domain", "(?:not|never) (?:yet )?(?:in|part of) the public domain"),
    (None, "domain", "public domain names?"),
    (None, "gpl", "(?:in)?compatible with the (?:gnu )?gpl"),
    (None, "gpl", "gpl (?:in)?compatible"),
)

_SPDX_PATTERNS = (
    ("0bsd", "0bsd", f"{_SPDX} 0bsd"),
    ("agpl-3.0", "agpl", f"{_SPDX} agpl 3 0(?: only| or later)?"),
    ("apache-2.0", "apache", f"{_SPDX} apache 2 0"),
    ("artistic-2.0", "artistic", f"{_SPDX} artistic 2 0"),
    ("bsd-2-clause", "bsd", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "bsd", f"{_SPDX} bsd 3 clause"),
    ("bsl-1.0", "bsl", f"{_SPDX} bsl 1 0"),
    ("busl-1.1", "busl", f"{_SPDX} busl 1 1"),
    ("cc0", "cc0", f"{_SPDX} cc0 1 0"),
    ("cddl", "cddl", f"{_SPDX} cddl 1 [01]"),
    ("epl-1.0", "epl", f"{_SPDX} epl 1 0"),
    ("epl-2.0", "epl", f"{_SPDX} epl 2 0"),
    ("eupl", "eupl", f"{_SPDX} eupl 1 [012]"),
    ("gfdl", "gfdl", f"{_SPDX} gfdl 1 [123](?: only| or later)?"),
    ("gpl-2.0", "gpl", f"{_SPDX} gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "gpl", f"{_SPDX} gpl 3 0(?: only| or later)?"),
    ("isc", "isc", f"{_SPDX} isc"),
    ("lgpl-2.1", "lgpl", f"{_SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "lgpl", f"{_SPDX} lgpl 3 0(?: only| or later)?"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mpl-2.0", "mpl", f"{_SPDX} mpl 2 0"),
    ("ofl", "ofl", f"{_SPDX} ofl 1 [01]"),
    ("unlicense", "unlicense", f"{_SPDX} unlicense"),
    ("zlib", "zlib", f"{_SPDX} zlib"),
)

_URL_PATTERNS = (
    ("agpl", "agpl", "gnu org licenses agpl(?: html| txt)?"),
    ("agpl-3.0", "agpl", "gnu org licenses agpl 3 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource", f"{_OSI} apache 2 0"),
    ("artistic-2.0", "perlfoundation", "perlfoundation org artistic license 2 ?0"),
    ("bsd-2-clause", "opensource", f"{_OSI} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI} bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("cc-by", "creativecommons", f"{_CC_URL} by [1-4] [05]"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc [1-4] [05]"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (?:nc nd|nd nc) [1-4] [05]"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa [1-4] [05]"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd [1-4] [05]"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa [1-4] [05]"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gpl", "gnu org (?:licenses|copyleft) gpl(?: html| txt)?"),
    ("gpl-2.0", "gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gpl", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", f"{_OSI} isc"),
    ("lgpl-2.1", "lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "lgpl", "gnu org licenses lgpl 3 0"),
    ("mit", "opensource", f"{_OSI} mit(?: license)?"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("ogl", "nationalarchives", "nationalarchives gov uk doc open government licence"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

_LICENSE_TEXT_PATTERNS = (
    (
        "0bsd",
        "hereby",
        "with or without fee is hereby granted the software is provided as is",
    ),
    (
        "agpl-3.0",
        "remotely",
        "all users interacting with it remotely through a computer network",
    ),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation (?:asf )?under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "artistic",
        "artistic",
        "maintains some (?:semblance of )?artistic control over the development",
    ),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("creative-commons", "commons", "creative commons corporation is not a law firm"),
    (
        "epl",
        "accompanying",
        "the accompanying program is provided under the terms of this eclipse",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "gfdl",
        "modify",
        "permission is granted to copy distribute and or modify this document",
    ),
    (
        "gpl",
        "redistribute",
        "this program is free software you can redistribute it and or modify it",
    ),
    ("hpnd", "supporting", "this permission notice appear in supporting documentation"),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "lgpl",
        "redistribute",
        "this library is free software you can redistribute it and or modify",
    ),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ms-pl", "governs", "this license governs use of the accompanying software"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "openssl",
        "openssl",
        "developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

_VERSION_PATTERNS = (
    ("afl-3.0", "academic", f"academic free {_LICENSE} (?:afl )?{_VERSION_PREFIX}3 0"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero {_GPL} {_BY_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3 agpl3", "(?:gnu )?agplv?3"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{_LICENSE}|under(?: the)?) apache {_VERSION_PREFIX}2 0",
    ),
    ("apsl-2.0", "apple", f"apple public source {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("bsd-2-clause", "bsd", f"bsd (?:2|two) clause(?: simplified)?(?: {_LICENSE})?"),
    ("bsd-2-clause", "bsd", f"(?:(?:2|two) clause|simplified) bsd(?: {_LICENSE})?"),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause(?: new or revised)?(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:3|three) clause bsd(?: {_LICENSE})?"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?"),
    ("busl-1.1", "business", f"business source {_LICENSE}(?: {_VERSION_PREFIX}1 1)?"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by", "commons", f"{_CC} (?:{_LICENSE} )?{_VERSION_PREFIX}[1-4] [05]"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    (
        "cc-by-nc",
        "kommerziell",
        "(?:creative commons )?namensnennung nicht kommerziell",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d(?: |’)utilisation commerciale",
    ),
    (
        "cc-by-nc",
        "nocomercial",
        "(?:creative commons )?(?:atribución|reconocimiento) nocomercial",
    ),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    (
        "cc-by-sa",
        "weitergabe",
        "(?:creative commons )?namensnennung weitergabe unter gleichen",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-sa",
        "compartirigual",
        "(?:creative commons )?(?:atribución|reconocimiento) compartirigual",
    ),
    ("cc0", "cc0", "cc0 1 0(?: universal)?(?: public domain dedication)?"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "ecl-2.0",
        "educational",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("gpl-1.0", "general", f"(?:gnu )?{_GPL} {_BY_FSF}version 1"),
    (
        "gpl-2.0",
        "general",
        f"(?:gnu )?{_GPL} (?:gpl )?{_BY_FSF}{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gplv2 gpl2", "(?:gnu )?gplv?2"),
    ("gpl-2.0", "general", f"version 2 of the (?:gnu )?{_GPL}"),
    (
        "gpl-3.0",
        "general",
        f"(?:gnu )?{_GPL} (?:gpl )?{_BY_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gplv3 gpl3", "(?:gnu )?gplv?3"),
    ("gpl-3.0", "general", f"version 3 of the (?:gnu )?{_GPL}"),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library {_GPL} {_BY_FSF}{_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser {_GPL} (?:lgpl )?{_BY_FSF}{_VERSION_PREFIX}2(?: 1)?",
    ),
    ("lgpl-2.1", "lgpl lgplv2", f"(?:gnu )?(?:lgpl {_VERSION_PREFIX}|lgplv)2 1"),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser {_GPL} (?:lgpl )?{_BY_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl lgplv3", f"(?:gnu )?(?:lgpl {_VERSION_PREFIX}|lgplv)3(?: 0)?"),
    (
        "lppl-1.3",
        "latex",
        f"latex project public {_LICENSE} (?:either )?{_VERSION_PREFIX}1 3[abc]?",
    ),
    ("mit-0", "attribution", f"mit no attribution(?: {_LICENSE})?"),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2 0",
    ),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION_PREFIX}2",
    ),
    ("osl-3.0", "software", f"open software {_LICENSE} (?:osl )?{_VERSION_PREFIX}3 0"),
    (
        "upl-1.0",
        "permissive",
        f"universal permissive {_LICENSE}(?: upl)?(?: {_VERSION_PREFIX}1 0)?",
    ),
    ("zpl-2.1", "zope", f"zope public {_LICENSE} (?:zpl )?{_VERSION_PREFIX}2 1"),
)

_NAME_PATTERNS = (
    ("0bsd", "bsd", f"(?:zero clause bsd|bsd zero clause)(?: {_LICENSE})?"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("artistic", "artistic", f"(?:perl|under the) artistic {_LICENSE}"),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("beerware", "beerware ware", f"beer ?ware {_LICENSE}"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("cc-by", "commons", _CC),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    ("cc0", "cc0", "(?:creative commons )?cc0"),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cdla", "agreement", f"community data {_LICENSE} agreement"),
    ("cecill", "cecill", f"(?:{_LICENSE} cecill|cecill {_LICENSE})"),
    ("commons-clause", "clause", f"commons clause(?: {_LICENSE} condition)?"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte(?: open licence)?"),
    ("eupl", "european eupl", f"european union public {_LICENSE}|eupl"),
    ("fal", "art", f"free art {_LICENSE}|licence art libre"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("gfdl", "gfdl fdl", "gnu fdl|gfdl"),
    ("gpl", "gnu", f"gnu (?:general )?public {_LICENSE}"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|under the gpl"),
    ("gpl", "générale", "licence publique générale gnu"),
    ("gpl", "pública", "licencia pública general (?:de )?gnu"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("lgpl", "lesser library", f"(?:gnu )?(?:lesser|library) (?:{_GPL}|gpl)"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    (
        "mit",
        "license licence licensed licenced",
        f"(?:mit|expat|x11) (?:style )?{_LICENSE}d?",
    ),
    ("mit", "license licence licencia", f"(?:{_LICENSE}|licencia) mit"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("odbl", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("openrail", "openrail rail", f"openrail|open rail (?:m )?{_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    (
        "polyform",
        "polyform",
        f"polyform (?:noncommercial|shield|strict|perimeter) {_LICENSE}",
    ),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("qpl", "q", f"q public {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("sspl", "server sspl", f"server side public {_LICENSE}|sspl"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document )?(?:notice and )?|document ){_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
)

_TERMS_PATTERNS = (
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("creative-commons", "commons", "creative commons"),
    ("crown-copyright", "crown", "crown copyright(?: (?:19|20)[0-9]{2})?"),
    (
        "no-training",
        "mining",
        "text and data mining (?:is prohibited|rights are reserved)",
    ),
    (
        "no-training",
        "train",
        "not be used to train (?:ai|artificial intelligence|machine learning)",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal )?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "commercial use is (?:strictly )?(?:prohibited|not permitted)",
    ),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction) is (?:strictly )?prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:book|publication|work) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    ("reserved", "reservados", "todos (?:los derechos|os direitos) reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("some-rights", "reserved", "some rights reserved"),
)

# Literal phrases that are always reported, even when nested in a more specific detection.
BASE_KIND = "base"
_BASE_PHRASES = (
    ("cc-by", "cc", "cc by"),
    ("gpl", "license", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

RULES = tuple(
    LicenseRule(label, tuple(keywords.split()), pattern, kind, priority)
    for kind, priority, signatures in (
        ("denial", 100, _NEGATION_PATTERNS),
        ("identifier", 100, _SPDX_PATTERNS),
        ("address", 95, _URL_PATTERNS),
        ("wording", 90, _LICENSE_TEXT_PATTERNS),
        ("version", 85, _VERSION_PATTERNS),
        ("name", 70, _NAME_PATTERNS),
        ("terms", 55, _TERMS_PATTERNS),
        (BASE_KIND, 50, _BASE_PHRASES),
    )
    for label, keywords, pattern in signatures
)
