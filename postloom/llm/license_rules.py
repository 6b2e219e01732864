"""Signature rules for software, content, data and model licences, in priority order.

The rules match phrases from the published licence texts, licence URLs, and full and short names. Labels
are lowercase SPDX identifiers when the matched text identifies the version, and the licence family otherwise.
"""

from postloom.llm.signature_rules import Rule

_LICENCE = "licen[cs]e"
_LICENSED_UNDER = "(licen[cs]ed|released|distributed|available|published|provided) under( the terms of)?( the| an?)?"
_CC = "creative commons attribution"
_NC = "non( )?commercial"
_ND = "no( )?deriv(s|atives|ative works)"
_SA = "share( )?alike"
_CC_VERSION = "( [1234] [05])?"
_OR_LATER = " or( at your option)?( any)? later"


def _version_pattern(version: str) -> str:
    """Build a pattern for a version suffix, e.g. ``2.0`` matches ``2``, ``v2``, ``v. 2.0`` and ``version 2.0``."""
    major, minor = version.split(".")
    return f"( version| v)? v?{major}" + ("( 0)?" if minor == "0" else f" {minor}")


def _build_rule_tier(
    confidence: float, *signatures: tuple[str, str]
) -> tuple[Rule, ...]:
    return tuple(Rule(label, confidence, pattern) for label, pattern in signatures)


_PUBLISHED_BY_FSF = f"general public {_LICENCE} as published by the free software foundation( either)? version"

LICENSE_TEXTS = _build_rule_tier(
    1.0,
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "this permission notice shall be included in all copies or substantial portions of the software",
    ),
    (
        "apache-2.0",
        f"you may not use this file except in compliance with the {_LICENCE}",
    ),
    (
        "apache-2.0",
        "licensed to the apache software foundation( asf)? under one or more contributor",
    ),
    ("apache-2.0", "terms and conditions for use reproduction and distribution"),
    (
        "apache-1.1",
        "this product includes software developed by the apache software foundation",
    ),
    ("agpl-3.0", f"gnu affero {_PUBLISHED_BY_FSF} 3"),
    ("lgpl-3.0", f"gnu lesser {_PUBLISHED_BY_FSF} 3"),
    ("lgpl-2.1", f"gnu lesser {_PUBLISHED_BY_FSF} 2 1"),
    ("lgpl-2.0", f"gnu library {_PUBLISHED_BY_FSF} 2"),
    ("gpl-3.0", f"gnu {_PUBLISHED_BY_FSF} 3"),
    ("gpl-2.0", f"gnu {_PUBLISHED_BY_FSF} 2"),
    (
        "agpl-3.0",
        "to ensure cooperation with the community in the case of network server software",
    ),
    (
        "gpl-3.0",
        f"gnu general public {_LICENCE} is a free copyleft {_LICENCE} for software",
    ),
    ("gfdl", "permission is granted to copy distribute and or modify this document"),
    ("gfdl", "with no invariant sections( with)? no front cover texts"),
    (
        "bsd-4-clause",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause",
        "neither the name of( _){1,8} nor the names of its contributors may be used to endorse",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("isc", "for any purpose with or without fee is hereby granted provided that"),
    (
        "0bsd",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "mpl-2.0",
        f"this source code form is subject to the terms of the mozilla public {_LICENCE}",
    ),
    ("mpl-2.0", "if a copy of the mpl was not distributed with this file"),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
    ),
    ("zlib", "the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions must be plainly marked as such"),
    (
        "bsl-1.0",
        "to any person or organization obtaining a copy of the software and accompanying documentation",
    ),
    (
        "cc0-1.0",
        "ha(s|ve) (waived|dedicated) all copyright and related (and|or) neighbou?ring rights",
    ),
    ("ofl", "to any person obtaining a copy of the font software"),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    ("ncsa", "to deal with the software without restriction"),
    ("json", "the software shall be used for good not evil"),
    ("beerware", "you think this stuff is worth it you can buy me a beer in return"),
    ("blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("artistic", "under the same terms as perl itself"),
)

LICENSE_URLS = _build_rule_tier(
    0.95,
    ("apache-2.0", "apache org licenses license 2 0"),
    ("agpl", "gnu org licenses agpl"),
    ("lgpl", "gnu org (licenses|copyleft)( old licenses)? (lgpl|lesser)"),
    ("gpl", "gnu org (licenses|copyleft)( old licenses)? gpl"),
    ("gfdl", "gnu org (licenses|copyleft)( old licenses)? fdl"),
    ("mit", "opensource org licenses? mit"),
    ("bsd-3-clause", "opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource org licenses? bsd 2 clause"),
    ("isc", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla org( _ _)? mpl 2 0"),
    ("epl-2.0", "eclipse org legal epl (2 0|v20)"),
    ("epl-1.0", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost org license 1 0"),
    ("cc-by-nc-nd", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons org licenses by"),
    ("cc0-1.0", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org publicdomain mark"),
    ("odbl-1.0", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons org licenses pddl"),
    ("ofl", "scripts sil org ofl"),
    ("unlicense", "unlicense org"),
    ("mit", "spdx license identifier mit"),
    ("mit-0", "spdx license identifier mit 0"),
    ("isc", "spdx license identifier isc"),
    ("zlib", "spdx license identifier zlib"),
    ("unlicense", "spdx license identifier unlicense"),
)

FULL_NAMES = _build_rule_tier(
    0.9,
    (
        "agpl-3.0-or-later",
        f"affero general public {_LICENCE}{_version_pattern('3.0')}{_OR_LATER}",
    ),
    ("agpl-3.0", f"affero general public {_LICENCE}{_version_pattern('3.0')}"),
    (
        "lgpl-3.0-or-later",
        f"lesser general public {_LICENCE}{_version_pattern('3.0')}{_OR_LATER}",
    ),
    ("lgpl-3.0", f"lesser general public {_LICENCE}{_version_pattern('3.0')}"),
    (
        "lgpl-2.1-or-later",
        f"lesser general public {_LICENCE}{_version_pattern('2.1')}{_OR_LATER}",
    ),
    ("lgpl-2.1", f"lesser general public {_LICENCE}{_version_pattern('2.1')}"),
    (
        "lgpl-2.0-or-later",
        f"(library|lesser) general public {_LICENCE}{_version_pattern('2.0')}{_OR_LATER}",
    ),
    (
        "lgpl-2.0",
        f"(library|lesser) general public {_LICENCE}{_version_pattern('2.0')}",
    ),
    (
        "gpl-3.0-or-later",
        f"general public {_LICENCE}{_version_pattern('3.0')}{_OR_LATER}",
    ),
    ("gpl-3.0", f"general public {_LICENCE}{_version_pattern('3.0')}"),
    ("gpl-3.0", f"version 3 of the gnu general public {_LICENCE}"),
    (
        "gpl-2.0-or-later",
        f"general public {_LICENCE}{_version_pattern('2.0')}{_OR_LATER}",
    ),
    ("gpl-2.0", f"general public {_LICENCE}{_version_pattern('2.0')}"),
    ("gpl-2.0", f"version 2 of the gnu general public {_LICENCE}"),
    ("gpl-1.0", f"general public {_LICENCE} version 1"),
    ("gfdl-1.3", f"free documentation {_LICENCE}{_version_pattern('1.3')}"),
    ("gfdl-1.2", f"free documentation {_LICENCE}{_version_pattern('1.2')}"),
    ("apache-2.0", f"apache( software)? {_LICENCE}{_version_pattern('2.0')}"),
    ("apache-2.0", f"apache{_version_pattern('2.0')} {_LICENCE}d?"),
    ("apache-2.0", f"{_LICENSED_UNDER} apache{_version_pattern('2.0')}"),
    ("apache-2.0", "spdx license identifier apache 2 0"),
    ("apache-1.1", f"apache( software)? {_LICENCE}{_version_pattern('1.1')}"),
    ("mit-0", "mit no attribution"),
    ("mit", f"{_LICENSED_UNDER} (mit|expat)( {_LICENCE})?"),
    ("bsd-4-clause", f"(original|4 clause|four clause) bsd {_LICENCE}"),
    ("bsd-3-clause", f"(new|modified|revised|3 clause|three clause) bsd {_LICENCE}"),
    ("bsd-2-clause", f"(simplified|2 clause|two clause) bsd {_LICENCE}"),
    ("bsd-3-clause-clear", f"clear bsd {_LICENCE}"),
    ("0bsd", f"bsd zero clause {_LICENCE}"),
    ("mpl-2.0", f"mozilla public {_LICENCE}{_version_pattern('2.0')}"),
    ("mpl-1.1", f"mozilla public {_LICENCE}{_version_pattern('1.1')}"),
    ("epl-2.0", f"eclipse public {_LICENCE}{_version_pattern('2.0')}"),
    ("epl-1.0", f"eclipse public {_LICENCE}{_version_pattern('1.0')}"),
    ("eupl-1.2", f"european union public {_LICENCE}{_version_pattern('1.2')}"),
    ("eupl-1.1", f"european union public {_LICENCE}{_version_pattern('1.1')}"),
    (
        "cddl-1.1",
        f"common development and distribution {_LICENCE}( cddl)?{_version_pattern('1.1')}",
    ),
    (
        "cddl-1.0",
        f"common development and distribution {_LICENCE}( cddl)?{_version_pattern('1.0')}",
    ),
    ("artistic-2.0", f"artistic {_LICENCE}{_version_pattern('2.0')}"),
    ("artistic-1.0", f"artistic {_LICENCE}{_version_pattern('1.0')}"),
    ("afl-3.0", f"academic free {_LICENCE}{_version_pattern('3.0')}"),
    ("osl-3.0", f"open software {_LICENCE}{_version_pattern('3.0')}"),
    ("ecl-2.0", f"educational community {_LICENCE}{_version_pattern('2.0')}"),
    ("ofl-1.1", f"open font {_LICENCE}{_version_pattern('1.1')}"),
    ("bsl-1.0", f"boost software {_LICENCE}"),
    ("busl-1.1", f"business source {_LICENCE}"),
    ("sspl-1.0", f"server side public {_LICENCE}"),
    ("elastic-2.0", f"elastic {_LICENCE}{_version_pattern('2.0')}"),
    ("upl-1.0", f"universal permissive {_LICENCE}"),
    ("blueoak-1.0.0", f"blue oak model {_LICENCE}"),
    (
        "mulanpsl-2.0",
        f"mulan (psl|permissive software {_LICENCE}){_version_pattern('2.0')}",
    ),
    ("ms-pl", f"microsoft public {_LICENCE}"),
    ("ms-rl", f"microsoft reciprocal {_LICENCE}"),
    ("cpal-1.0", f"common public attribution {_LICENCE}"),
    ("cpl-1.0", f"common public {_LICENCE}"),
    ("ipl-1.0", f"ibm public {_LICENCE}"),
    ("psf-2.0", f"python software foundation {_LICENCE}"),
    ("ncsa", f"illinois ncsa open source {_LICENCE}"),
    ("nasa-1.3", "nasa open source agreement"),
    ("polyform-noncommercial", f"polyform noncommercial {_LICENCE}"),
    ("polyform-small-business", f"polyform small business {_LICENCE}"),
    ("cc-by-nc-nd", f"{_CC} {_NC} {_ND}{_CC_VERSION}"),
    ("cc-by-nc-sa", f"{_CC} {_NC} {_SA}{_CC_VERSION}"),
    ("cc-by-nc", f"{_CC} {_NC}{_CC_VERSION}"),
    ("cc-by-nd", f"{_CC} {_ND}{_CC_VERSION}"),
    ("cc-by-sa", f"{_CC} {_SA}{_CC_VERSION}"),
    ("cc-by-nc", "creative commons namensnennung nicht( )?kommerziell"),
    (
        "cc-by-sa",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", f"{_CC} pas d( |’)utilisation commerciale"),
    ("cc-by-sa", f"{_CC} partage dans les mêmes conditions"),
    ("cc-by-nc", "creative commons (atribución|reconocimiento) no( )?comercial"),
    ("cc-by-sa", "creative commons (atribución|reconocimiento) compartir( )?igual"),
    (
        "cc-by",
        f"creative commons (attribution|namensnennung|atribución|reconocimiento){_CC_VERSION}",
    ),
    ("cc0-1.0", "creative commons (zero|cc0)"),
    ("cc0-1.0", "cc0( 1 0)?( universal)? public domain dedication"),
    ("odbl-1.0", f"open database {_LICENCE}"),
    ("odc-by-1.0", f"open data commons attribution {_LICENCE}"),
    ("pddl-1.0", f"public domain dedication( and)? {_LICENCE}"),
    ("cdla-permissive", f"community data {_LICENCE} agreement permissive"),
    ("cdla-sharing", f"community data {_LICENCE} agreement sharing"),
    ("c-uda-1.0", "computational use of data agreement"),
    ("o-uda-1.0", "open use of data agreement"),
    ("ogl-uk-3.0", f"open government {_LICENCE}{_version_pattern('3.0')}"),
    ("ogl-canada-2.0", f"open government {_LICENCE} canada"),
    ("etalab", "licence ouverte"),
    ("dl-de-by-2.0", "datenlizenz deutschland( _)? namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz deutschland( _)? zero"),
    ("nlod", f"norwegian {_LICENCE} for open government data"),
    ("kogl", f"korea open government {_LICENCE}"),
)

SHORT_NAMES = _build_rule_tier(
    0.8,
    ("agpl-3.0-or-later", f"agpl{_version_pattern('3.0')}{_OR_LATER}"),
    ("agpl-3.0", f"agpl{_version_pattern('3.0')}"),
    ("agpl-3.0", "agplv?3"),
    ("agpl-3.0", f"affero gpl{_version_pattern('3.0')}"),
    ("lgpl-3.0-or-later", f"lgpl{_version_pattern('3.0')}{_OR_LATER}"),
    ("lgpl-3.0", f"lgpl{_version_pattern('3.0')}"),
    ("lgpl-3.0", "lgplv?3"),
    ("lgpl-2.1-or-later", f"lgpl{_version_pattern('2.1')}{_OR_LATER}"),
    ("lgpl-2.1", f"lgpl{_version_pattern('2.1')}"),
    ("lgpl-2.1", "lgplv?2 1"),
    ("gpl-3.0-or-later", f"gpl{_version_pattern('3.0')}{_OR_LATER}"),
    ("gpl-3.0-or-later", f"gplv?3{_OR_LATER}"),
    ("gpl-3.0", f"gpl{_version_pattern('3.0')}"),
    ("gpl-3.0", "gplv?3"),
    ("gpl-2.0-or-later", f"gpl{_version_pattern('2.0')}{_OR_LATER}"),
    ("gpl-2.0-or-later", f"gplv?2{_OR_LATER}"),
    ("gpl-2.0", f"gpl{_version_pattern('2.0')}"),
    ("gpl-2.0", "gplv?2"),
    ("gfdl-1.3", f"gfdl{_version_pattern('1.3')}"),
    ("bsd-4-clause", "bsd (4|four) clause"),
    ("bsd-3-clause", "bsd (3|three) clause"),
    ("bsd-2-clause", "bsd (2|two) clause"),
    ("0bsd", "0bsd"),
    ("mpl-2.0", f"mpl{_version_pattern('2.0')}"),
    ("mpl-1.1", f"mpl{_version_pattern('1.1')}"),
    ("epl-2.0", "epl v?2 0"),
    ("epl-1.0", "epl v?1 0"),
    ("eupl-1.2", f"eupl{_version_pattern('1.2')}"),
    ("cddl-1.1", f"cddl{_version_pattern('1.1')}"),
    ("cddl-1.0", f"cddl{_version_pattern('1.0')}"),
    ("ofl-1.1", f"ofl{_version_pattern('1.1')}"),
    ("bsl-1.0", "bsl 1 0"),
    ("busl-1.1", "busl 1 1"),
    ("cecill-b", "cecill b"),
    ("cecill-c", "cecill c"),
    ("wtfpl", "wtfpl"),
    ("odbl-1.0", "odbl"),
    ("cc-by-nc-nd", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nd", f"cc by nd{_CC_VERSION}"),
    ("cc-by-sa", f"cc by sa{_CC_VERSION}"),
    ("cc-by", f"cc by ([1234] [05]|{_LICENCE})"),
    ("cc0-1.0", "cc0( 1 0)?"),
    ("openrail", "openrail"),
)

RIGHTS_RESERVED_NOTICES = _build_rule_tier(
    0.7,
    ("all-rights-reserved", "all rights reserved"),
    ("all-rights-reserved", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous( les)? droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "todos los derechos reservados"),
    ("all-rights-reserved", "todos os direitos reservados"),
    ("all-rights-reserved", "tutti i diritti( sono)? riservati"),
    ("all-rights-reserved", "alle rechten voorbehouden"),
    ("all-rights-reserved", "wszelkie prawa zastrzeżone"),
    ("all-rights-reserved", "무단( )?전재( 및)? 재배포 금지"),
    ("all-rights-reserved", "no part of this _ may be (reproduced|copied|distributed)"),
    ("proprietary", "proprietary( and)? confidential"),
    ("proprietary", "confidential( and)? proprietary"),
    (
        "proprietary",
        "unauthori[sz]ed (copying|reproduction|distribution)( _){0,8} is( strictly)? prohibited",
    ),
    ("proprietary", f"end user {_LICENCE} agreement"),
    (
        "non-commercial",
        f"for( personal| research)?( and| or)? {_NC} (use|purposes) only",
    ),
    ("non-commercial", "not for commercial use"),
    ("commons-clause", f"commons clause {_LICENCE} condition"),
    (
        "no-training",
        "(may|must|shall) not be used (for training|to train)( _){0,4} (models?|systems?)",
    ),
    ("no-training", "text and data mining( _){0,6} (reserved|prohibited)"),
)

# Exact matches for the three best-known licence names. These rank below all more specific rules.
BASE_RULES = _build_rule_tier(
    0.6,
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

FAMILY_NAMES = _build_rule_tier(
    0.6,
    ("agpl", f"affero (general public {_LICENCE}|gpl)"),
    ("lgpl", f"(lesser|library) (general public {_LICENCE}|gpl)"),
    ("agpl", f"{_LICENSED_UNDER}( gnu)? agpl"),
    ("lgpl", f"{_LICENSED_UNDER}( gnu)? lgpl"),
    ("gpl", f"{_LICENSED_UNDER}( gnu)? gpl"),
    ("gpl", f"gnu (gpl|public {_LICENCE})"),
    ("gpl", "general public licence"),
    ("gfdl", f"gnu free documentation {_LICENCE}"),
    ("mit", "mit (licence|licen[cs]ed)"),
    ("mit", f"mit style {_LICENCE}"),
    ("apache", f"apache (licence|software {_LICENCE})"),
    ("bsd", f"bsd( style| like)? {_LICENCE}d?"),
    ("isc", f"isc {_LICENCE}"),
    ("zlib", f"zlib( libpng)? {_LICENCE}"),
    ("x11", f"x11 {_LICENCE}"),
    ("mpl", f"mozilla public {_LICENCE}"),
    ("epl", f"eclipse public {_LICENCE}"),
    ("eupl", f"european union public {_LICENCE}"),
    ("cddl", f"common development and distribution {_LICENCE}"),
    ("artistic", f"{_LICENSED_UNDER}( perl)? artistic {_LICENCE}"),
    ("afl", f"academic free {_LICENCE}"),
    ("osl", f"open software {_LICENCE}"),
    ("ofl", f"open font {_LICENCE}"),
    ("lppl", f"latex project public {_LICENCE}"),
    ("apsl", f"apple public source {_LICENCE}"),
    ("zpl", f"zope public {_LICENCE}"),
    ("php", f"php {_LICENCE}"),
    ("postgresql", f"postgresql {_LICENCE}"),
    ("openssl", f"openssl {_LICENCE}"),
    ("w3c", f"w3c software( and document)?( notice and)? {_LICENCE}"),
    ("unicode", f"unicode( inc)? {_LICENCE}"),
    ("cecill", f"cecill {_LICENCE}"),
    ("hippocratic", f"hippocratic {_LICENCE}"),
    ("ogl", f"open government {_LICENCE}"),
    ("unlicense", "the unlicense"),
    ("creative-commons", f"creative commons {_LICENCE}"),
    ("public-domain", "(released|dedicated|placed|is) (in|into|to) the public domain"),
)

RULES = (
    *LICENSE_TEXTS,
    *LICENSE_URLS,
    *FULL_NAMES,
    *SHORT_NAMES,
    *RIGHTS_RESERVED_NOTICES,
    *FAMILY_NAMES,
    *BASE_RULES,
)
