"""The license signature rules: what each license looks like in lower-case words.

A rule is (label, keyword, pattern). Its pattern is matched against a text
reduced to lower-case words with one space between them, so "Version 2.0"
reads "version 2 0". It is tried only on texts that contain its keyword.
Rules stand in order of priority within each tier; tiers run from exact
identifiers and grants to loose family names.
"""

from __future__ import annotations

# Identifiers, addresses and sentences that occur in one license only.
EXACT = [
    ("mit", "spdx license identifier mit", r"spdx license identifier mit"),
    ("mit", "opensource org", r"opensource org licenses? mit( license)?( php)?"),
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit-0", "spdx license identifier mit 0", r"spdx license identifier mit 0"),
    ("apache-2.0", "spdx license identifier apache", r"spdx license identifier apache 2 0"),
    ("apache-2.0", "apache org", r"(www )?apache org licenses? license 2 0( txt| html)?"),
    ("apache-2.0", "unless required by applicable law", r"unless required by applicable law or agreed to in writing software"),
    ("apache-1.1", "spdx license identifier apache", r"spdx license identifier apache 1 1"),
    ("apache-1.0", "spdx license identifier apache", r"spdx license identifier apache 1 0"),
    ("gpl-2.0-only", "spdx license identifier gpl", r"spdx license identifier gpl 2 0( only)?"),
    ("gpl-2.0-or-later", "spdx license identifier gpl", r"spdx license identifier gpl 2 0 or later"),
    ("gpl-3.0-only", "spdx license identifier gpl", r"spdx license identifier gpl 3 0( only)?"),
    ("gpl-3.0-or-later", "spdx license identifier gpl", r"spdx license identifier gpl 3 0 or later"),
    ("gpl-3.0", "gnu org", r"gnu org licenses? gpl 3 0( html| txt)?"),
    ("gpl-2.0", "gnu org", r"gnu org licenses?( old licenses)? gpl 2 0( html| txt)?"),
    ("gpl", "gnu org", r"gnu org (licenses?|copyleft) gpl( html| txt)?"),
    ("lgpl-2.1", "spdx license identifier lgpl", r"spdx license identifier lgpl 2 1( only| or later)?"),
    ("lgpl-3.0", "spdx license identifier lgpl", r"spdx license identifier lgpl 3 0( only| or later)?"),
    ("lgpl-2.1", "gnu org", r"gnu org licenses?( old licenses)? lgpl 2 1( html| txt)?"),
    ("lgpl-3.0", "gnu org", r"gnu org licenses? lgpl 3 0( html| txt)?"),
    ("agpl-3.0", "spdx license identifier agpl", r"spdx license identifier agpl 3 0( only| or later)?"),
    ("agpl-3.0", "gnu org", r"gnu org licenses? agpl( 3 0)?( html| txt)?"),
    ("gfdl", "gnu org", r"gnu org (licenses?|copyleft) fdl( 1 [123])?( html| txt)?"),
    ("bsd-2-clause", "spdx license identifier bsd", r"spdx license identifier bsd 2 clause"),
    ("bsd-3-clause", "spdx license identifier bsd", r"spdx license identifier bsd 3 clause"),
    ("bsd-4-clause", "spdx license identifier bsd", r"spdx license identifier bsd 4 clause"),
    ("0bsd", "spdx license identifier 0bsd", r"spdx license identifier 0bsd"),
    ("bsd", "redistribution and use in source", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "opensource org", r"opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource org", r"opensource org licenses? bsd 2 clause"),
    ("mpl-2.0", "spdx license identifier mpl", r"spdx license identifier mpl 2 0"),
    ("mpl-1.1", "spdx license identifier mpl", r"spdx license identifier mpl 1 1"),
    ("mpl-2.0", "mozilla org", r"mozilla org mpl 2 0"),
    ("mpl-2.0", "source code form is subject", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl-2.0", "spdx license identifier epl", r"spdx license identifier epl 2 0"),
    ("epl-1.0", "spdx license identifier epl", r"spdx license identifier epl 1 0"),
    ("epl-2.0", "eclipse org", r"eclipse org legal epl (v20|2 0)( html)?"),
    ("epl-1.0", "eclipse org", r"eclipse org legal epl v10( html)?"),
    ("isc", "spdx license identifier isc", r"spdx license identifier isc"),
    ("isc", "permission to use copy modify", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "spdx license identifier zlib", r"spdx license identifier zlib"),
    ("zlib", "altered source versions", r"altered source versions must be plainly marked as such"),
    ("bsl-1.0", "spdx license identifier bsl", r"spdx license identifier bsl 1 0"),
    ("bsl-1.0", "boost org", r"boost org license 1 0( txt)?"),
    ("unlicense", "spdx license identifier unlicense", r"spdx license identifier unlicense"),
    ("unlicense", "unencumbered software", r"this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "spdx license identifier cc0", r"spdx license identifier cc0 1 0"),
    ("cc0-1.0", "creativecommons org", r"creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons org", r"creativecommons org publicdomain mark 1 0"),
    ("cc-by-4.0", "creativecommons org", r"creativecommons org licenses by 4 0"),
    ("cc-by-3.0", "creativecommons org", r"creativecommons org licenses by 3 0"),
    ("cc-by-2.0", "creativecommons org", r"creativecommons org licenses by 2 [05]"),
    ("cc-by-sa-4.0", "creativecommons org", r"creativecommons org licenses by sa 4 0"),
    ("cc-by-sa-3.0", "creativecommons org", r"creativecommons org licenses by sa 3 0"),
    ("cc-by-nd-4.0", "creativecommons org", r"creativecommons org licenses by nd 4 0"),
    ("cc-by-nc-4.0", "creativecommons org", r"creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-sa-4.0", "creativecommons org", r"creativecommons org licenses by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "creativecommons org", r"creativecommons org licenses by nc nd 4 0"),
    ("ofl-1.1", "scripts sil org", r"scripts sil org ofl"),
    ("artistic-2.0", "spdx license identifier artistic", r"spdx license identifier artistic 2 0"),
    ("wtfpl", "spdx license identifier wtfpl", r"spdx license identifier wtfpl"),
    ("eupl-1.2", "spdx license identifier eupl", r"spdx license identifier eupl 1 2"),
    ("odbl-1.0", "opendatacommons org", r"opendatacommons org licenses odbl( 1 0)?"),
    ("odc-by-1.0", "opendatacommons org", r"opendatacommons org licenses by( 1 0)?"),
    ("pddl-1.0", "opendatacommons org", r"opendatacommons org licenses pddl( 1 0)?"),
]

# Names given with a version or variant.
VERSIONED = [
    ("apache-2.0", "apache", r"apache (software )?licen[cs]e (version |v )?2( 0)?"),
    ("apache-2.0", "apache 2", r"apache 2( 0)? licen[cs]e"),
    ("apache-1.1", "apache", r"apache (software )?licen[cs]e (version |v )?1 1"),
    ("apache-1.0", "apache", r"apache (software )?licen[cs]e (version |v )?1 0"),
    ("agpl-3.0", "affero", r"(gnu )?affero general public licen[cs]e (version |v )?3( 0)?"),
    ("agpl-3.0", "agpl", r"agpl( v)? ?3( 0)?"),
    ("lgpl-2.0", "library general", r"(gnu )?library general public licen[cs]e (version |v )?2( 0)?"),
    ("lgpl-2.1", "lesser general", r"(gnu )?lesser general public licen[cs]e (version |v )?2 1"),
    ("lgpl-3.0", "lesser general", r"(gnu )?lesser general public licen[cs]e (version |v )?3( 0)?"),
    ("lgpl-2.1", "lgpl", r"lgpl( v)? ?2 1"),
    ("lgpl-3.0", "lgpl", r"lgpl( v)? ?3( 0)?"),
    ("gpl-1.0", "general public", r"(gnu )?general public licen[cs]e (version |v )?1( 0)?"),
    ("gpl-2.0", "general public", r"(gnu )?general public licen[cs]e (version |v )?2( 0)?"),
    ("gpl-3.0", "general public", r"(gnu )?general public licen[cs]e (version |v )?3( 0)?"),
    ("gpl-2.0", "gpl", r"(gnu )?gpl( v| version)? ?2( 0)?"),
    ("gpl-3.0", "gpl", r"(gnu )?gpl( v| version)? ?3( 0)?"),
    ("gfdl-1.1", "free documentation", r"(gnu )?free documentation licen[cs]e (version |v )?1 1"),
    ("gfdl-1.2", "free documentation", r"(gnu )?free documentation licen[cs]e (version |v )?1 2"),
    ("gfdl-1.3", "free documentation", r"(gnu )?free documentation licen[cs]e (version |v )?1 3"),
    ("bsd-2-clause", "bsd", r"(simplified |freebsd |2 clause |two clause )bsd( licen[cs]e)?"),
    ("bsd-2-clause", "bsd 2", r"bsd 2 clause( licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(new |modified |revised |3 clause |three clause )bsd licen[cs]e"),
    ("bsd-3-clause", "bsd 3", r"bsd 3 clause( licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"(original |4 clause |four clause )bsd licen[cs]e"),
    ("0bsd", "bsd", r"(zero clause bsd|bsd zero clause|0bsd)( licen[cs]e)?"),
    ("mpl-1.0", "mozilla", r"mozilla public licen[cs]e (version |v )?1 0"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e (version |v )?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e (version |v )?2( 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e (version |v )?1( 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e (version |v )?2( 0)?"),
    ("cddl-1.0", "common development", r"common development and distribution licen[cs]e( cddl)? (version |v )?1( 0)?"),
    ("cddl-1.1", "common development", r"common development and distribution licen[cs]e( cddl)? (version |v )?1 1"),
    ("eupl-1.1", "european union", r"european union public licen[cs]e (version |v )?1 1"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e (version |v )?1 2"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e (version |v )?1( 0)?"),
    ("artistic-1.0", "artistic", r"artistic licen[cs]e (version |v )?1( 0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e (version |v )?2( 0)?"),
    ("osl-3.0", "open software", r"open software licen[cs]e (version |v )?3( 0)?"),
    ("afl-3.0", "academic free", r"academic free licen[cs]e (version |v )?3( 0)?"),
    ("ofl-1.1", "open font", r"(sil )?open font licen[cs]e (version |v )?1 1"),
    ("psf-2.0", "python software", r"python software foundation licen[cs]e (version |v )?2"),
    ("php-3.01", "php license", r"php license (version |v )?3 01"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e( ms pl)?"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e( ms rl)?"),
    ("cc0-1.0", "cc0", r"cc0( 1 0)?( universal)?( public domain dedication)?"),
    ("cc-by-1.0", "cc by", r"cc by 1 0"),
    ("cc-by-2.0", "cc by", r"cc by 2 0"),
    ("cc-by-2.5", "cc by", r"cc by 2 5"),
    ("cc-by-3.0", "cc by", r"cc by 3 0"),
    ("cc-by-4.0", "cc by", r"cc by 4 0"),
    ("cc-by-sa-2.0", "cc by sa", r"cc by sa 2 0"),
    ("cc-by-sa-2.5", "cc by sa", r"cc by sa 2 5"),
    ("cc-by-sa-3.0", "cc by sa", r"cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc by sa", r"cc by sa 4 0"),
    ("cc-by-nd-3.0", "cc by nd", r"cc by nd 3 0"),
    ("cc-by-nd-4.0", "cc by nd", r"cc by nd 4 0"),
    ("cc-by-nc-2.0", "cc by nc", r"cc by nc 2 0"),
    ("cc-by-nc-3.0", "cc by nc", r"cc by nc 3 0"),
    ("cc-by-nc-4.0", "cc by nc", r"cc by nc 4 0"),
    ("cc-by-nc-sa-3.0", "cc by nc sa", r"cc by nc sa 3 0"),
    ("cc-by-nc-sa-4.0", "cc by nc sa", r"cc by nc sa 4 0"),
    ("cc-by-nc-nd-3.0", "cc by nc nd", r"cc by nc nd 3 0"),
    ("cc-by-nc-nd-4.0", "cc by nc nd", r"cc by nc nd 4 0"),
    ("cc-by-4.0", "creative commons", r"creative commons attribution (international )?(version )?4 0( international)?( licen[cs]e)?"),
    ("cc-by-3.0", "creative commons", r"creative commons attribution (version )?3 0( unported)?( licen[cs]e)?"),
    ("cc-by-sa-4.0", "creative commons", r"creative commons attribution share ?alike (international )?4 0( international)?( licen[cs]e)?"),
    ("cc-by-sa-3.0", "creative commons", r"creative commons attribution share ?alike 3 0( unported)?( licen[cs]e)?"),
    ("cc-by-nd-4.0", "creative commons", r"creative commons attribution no ?deriv(ative)?s 4 0( international)?( licen[cs]e)?"),
    ("cc-by-nc-4.0", "creative commons", r"creative commons attribution non ?commercial 4 0( international)?( licen[cs]e)?"),
    ("cc-by-nc-sa-4.0", "creative commons", r"creative commons attribution non ?commercial share ?alike 4 0( international)?( licen[cs]e)?"),
    ("cc-by-nc-nd-4.0", "creative commons", r"creative commons attribution non ?commercial no ?deriv(ative)?s 4 0( international)?( licen[cs]e)?"),
    ("openrail-m", "rail m", r"(creativeml |bigscience )?open ?rail m( licen[cs]e)?"),
]

# Family names without a version, and statements of ownership.
FAMILY = [
    ("mit", "mit license", r"(the )?mit license"),
    ("mit", "mit licence", r"(the )?mit licence"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("mit", "x11", r"x11 licen[cs]e"),
    ("apache", "apache", r"apache (software )?licen[cs]e"),
    ("agpl", "affero", r"(gnu )?affero general public licen[cs]e"),
    ("agpl", "agpl", r"agpl"),
    ("lgpl", "lesser general", r"(gnu )?lesser general public licen[cs]e"),
    ("lgpl", "library general", r"(gnu )?library general public licen[cs]e"),
    ("lgpl", "lgpl", r"lgpl"),
    ("gpl", "general public", r"(gnu )?general public licen[cs]e"),
    ("gpl", "gnu gpl", r"gnu gpl"),
    ("gpl", "gpl licen", r"gpl licen[cs]ed?"),
    ("gfdl", "free documentation", r"(gnu )?free documentation licen[cs]e"),
    ("bsd", "bsd licen", r"bsd licen[cs]ed?"),
    ("bsd", "bsd style", r"bsd style licen[cs]e"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("cpl", "common public", r"common public licen[cs]e"),
    ("ipl", "ibm public", r"ibm public licen[cs]e"),
    ("cddl", "common development", r"common development and distribution licen[cs]e"),
    ("eupl", "european union", r"european union public licen[cs]e"),
    ("isc", "isc licen", r"isc licen[cs]e"),
    ("zlib", "zlib", r"zlib( libpng)? licen[cs]e"),
    ("bsl", "boost", r"boost software licen[cs]e"),
    ("artistic", "artistic", r"artistic licen[cs]e"),
    ("osl", "open software", r"open software licen[cs]e"),
    ("afl", "academic free", r"academic free licen[cs]e"),
    ("ofl", "open font", r"(sil )?open font licen[cs]e"),
    ("psf", "python software", r"python software foundation licen[cs]e"),
    ("php", "php licen", r"php licen[cs]e"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("wtfpl", "what the fuck", r"do what the fuck you want to public licen[cs]e"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("odbl", "open database", r"open database licen[cs]e"),
    ("cc-by", "creative commons", r"creative commons attribution( licen[cs]e)?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike( licen[cs]e)?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial( licen[cs]e)?"),
    ("creative-commons", "creative commons", r"creative commons( licen[cs]e)?"),
    ("public-domain", "public domain", r"(released |dedicated |placed )(in|into|to) the public domain"),
    ("busl", "business source", r"business source licen[cs]e"),
    ("sspl", "server side public", r"server side public licen[cs]e"),
    ("elastic", "elastic licen", r"elastic licen[cs]e"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
    ("proprietary", "proprietary", r"proprietary and confidential"),
    ("proprietary", "may not be reproduced", r"may not be reproduced( or distributed)? without( the)?( prior)? (written )?permission"),
]

# Confidence of a tier's detections, best tier first.
TIERS = [(EXACT, 1.0), (VERSIONED, 0.9), (FAMILY, 0.6)]
