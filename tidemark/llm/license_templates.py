"""Templates for the names and standard notices of common licenses."""

from tidemark.llm.licenses import LicenseTemplate

# Phrases that are counted separately in every report.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license", exact=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
)

# Additional license names and rights-reserved statements.
_NAMES = {
    "agpl": ["GNU Affero General Public License", "SPDX-License-Identifier: AGPL"],
    "all-rights-reserved": ["all rights reserved"],
    "apache-2": ["Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["BSD 2-Clause", "BSD 3-Clause", "under the BSD license"],
    "cc-by": ["CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl-2": [
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "gpl-3": [
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "lgpl": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": ["SPDX-License-Identifier: MIT"],
    "mpl-2": [
        "Mozilla Public License, Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}

_GPL_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)

# The opening sentences of the standard notices.
_NOTICES = {
    "apache-2": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "gpl-2": _GPL_NOTICE.format(2),
    "gpl-3": _GPL_NOTICE.format(3),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "mpl-2": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    *BASE_PHRASES,
    *(
        LicenseTemplate(label, name, exact=True)
        for label, names in _NAMES.items()
        for name in names
    ),
    *(LicenseTemplate(label, notice) for label, notice in _NOTICES.items()),
)
