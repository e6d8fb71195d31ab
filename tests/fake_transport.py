"""A transport that invents a profile document per request, for tests of the HTTP source.

Every document is made up for the tests. Request numbers divisible by 7 fail
as a transport error, those divisible by 11 get an HTTP 503 page.
"""

from __future__ import annotations

import datetime
import json


def invented_profiles(request_ids, options):
    now = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    for rid in request_ids:
        if rid % 7 == 0:
            yield (rid, now, None, None, None, "ConnectTimeout: connect timed out", None)
        elif rid % 11 == 0:
            yield (rid, now, now, 503, "<html>503 Service Unavailable</html>", None, 5)
        else:
            profile = {
                "gender": "male",
                "name": {"first": f"N{rid}", "last": "L"},
                "location": {
                    "street": {"number": rid, "name": "Made-up Road"},
                    "city": "Nowhere",
                    "state": None,
                    "country": "Testland",
                    "postcode": f"{rid:05d}",
                },
                "email": f"n{rid}@example.invalid",
                "login": {"username": f"n{rid}"},
                "dob": {"date": "2000-01-01T00:00:00.000Z"},
                "registered": {"date": "2020-01-01T00:00:00.000Z"},
                "phone": "000",
                "picture": {"medium": "https://example.invalid/p.jpg"},
            }
            yield (rid, now, now, 200, json.dumps({"results": [profile], "info": {}}), None, 5)
