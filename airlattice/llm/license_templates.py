"""Default license phrases and notices used for license scanning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that identify a license family, keyed by label.
FAMILY_PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Phrases that identify a specific license, keyed by label.
NAME_PHRASES = {
    "agpl": "affero general public license",
    "apache-2.0": "apache license, version 2.0",
    "cc-by-nc": "cc by-nc",
    "cc-by-nd": "cc by-nd",
    "cc-by-sa": "cc by-sa",
    "cc0": "cc0 1.0 universal",
    "gpl-2.0": "gnu general public license, version 2",
    "gpl-3.0": "gnu general public license, version 3",
    "lgpl": "lesser general public license",
    "mit": "mit license",
    "mpl": "mozilla public license",
}

# Verbatim opening text of standard license notices, keyed by label.
NOTICES = {
    "apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer."
    ),
    "gpl-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version."
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software, either in "
        "source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means."
    ),
}
NOTICE_SIMILARITY = 0.7


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the default templates as ``(label, text, min_similarity)``.

    Phrases require an exact match, while notices allow fuzzy matches.
    """
    rows = [(*item, 1.0) for item in [*FAMILY_PHRASES.items(), *NAME_PHRASES.items()]]
    rows += [(*item, NOTICE_SIMILARITY) for item in NOTICES.items()]
    template_array = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        F.inline(template_array).alias("label", "text", "min_similarity")
    )
