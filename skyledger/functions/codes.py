"""Code dictionaries that turn filed category codes into readable labels.

The label texts must equal the published code descriptions exactly, because
decoded values become group keys and output values.  Two variants exist for
carrier groups: the "keep" dictionaries used with pass-through decoding and
the "strict" dictionaries used where unknown codes must become missing.
"""

from __future__ import annotations

# Region codes (also used for ENTITY and CARRIER_REGION).
REGION = {
    "A": "Atlantic",
    "D": "Domestic",
    "I": "International",
    "L": "Latin America",
    "P": "Pacific",
    "S": "System",
}

# Carrier group codes, pass-through variant (includes 0).
CARRIER_GROUP = {
    0: "International Carriers",
    1: "Regional Carriers (including Large, Medium, Commuter, Small Certified)",
    2: "National Carriers",
    3: "Major Carriers",
    7: "Domestic Only - All Cargo Carriers",
}

# Carrier group codes, strict variant (0 is unknown here).
CARRIER_GROUP_STRICT = {
    1: "Regional Carriers (including Large, Medium, Commuter, Small Certified)",
    2: "National Carriers",
    3: "Major Carriers",
    7: "Domestic Only - All Cargo Carriers",
}

# New carrier group codes, pass-through variant (6 and 9 share a label).
CARRIER_GROUP_NEW = {
    0: "Foreign Carriers",
    1: "Large Regional Carriers (carriers with annual revenue of $20 million to $100 million)",
    2: "National Carriers (carriers with annual revenue over $100 million to $1 billion)",
    3: "Major Carriers (carriers with annual revenue over $1 billion)",
    4: "Medium Regional Carriers (carriers with annual revenue under $20 million)",
    5: "Small Certificated Carrier",
    6: "Commuter Carriers",
    7: "All Cargo Carriers",
    9: "Commuter Carriers",
}

# New carrier group codes, strict variant with the long labels (0 and 8 unknown).
CARRIER_GROUP_NEW_STRICT = {
    1: "Large Regional Carriers (carriers with annual revenue of $20 million to $100 million)",
    2: "National Carriers (carriers with annual revenue over $100 million to $1 billion)",
    3: "Major Carriers (carriers with annual revenue over $1 billion)",
    4: "Medium Regional Carriers (carriers with annual revenue under $20 million)",
    5: "Small Certificated Carriers (carrier holding certificate issued under 49 U.S.C. section 41101 and operating aircraft designed to have a maximum seating capacity of 60 or less seat or a maximum payload of 18,000 pounds or less.)",
    6: "Commuter Carriers (air taxi operator which performs at least five round trips per week between two or more points and publishes flight schedules which specify the times, days of the weeks and plans between which such flights are performed.)",
    7: "All Cargo Carriers operating under certificates issued under 49 U.S.C. section 41103",
    9: "Commuter Carriers (Air Taxi providing Essential Air Service)",
}

# Service classes; K, V and Z are subtotals.  N, Q and R have no label.
SERVICE_CLASS = {
    "A": "Scheduled First Class Passenger/ Cargo Service A",
    "C": "Scheduled Coach Passenger/ Cargo Service C",
    "E": "Scheduled Mixed First Class And Coach, Passenger/ Cargo Service E",
    "F": "Scheduled Passenger/ Cargo Service F",
    "G": "Scheduled All Cargo Service G",
    "K": "Scheduled Service K (F+G)",
    "L": "Non-Scheduled Civilian Passenger/ Cargo Service L",
    "P": "Non-Scheduled Civilian All Cargo Service P",
    "V": "Non-Scheduled Service V (L+N+P+R) For U.S. Carrier And (L+P+Q) For Foreign Carrier",
    "Z": "All Service Z (K+V)",
}

# Aircraft groups by engine type and count.
AIRCRAFT_GROUP = {
    0: "Piston, 1-Engine/Combined Single Engine (Piston/Turbine)",
    1: "Piston, 2-Engine",
    2: "Piston, 3-Engine/4-Engine",
    3: "Helicopter/Stol",
    4: "Turbo-Prop, 1-Engine/2-Engine",
    5: "Turbo-Prop, 4-Engine",
    6: "Jet, 2-Engine",
    7: "Jet, 3-Engine",
    8: "Jet, 4-Engine/6-Engine",
}

# Aircraft configurations; the text key covers the all-groups summary row.
AIRCRAFT_CONFIG = {
    1: "Passenger Configuration",
    2: "Freight Configuration",
    3: "Combined Passenger and Freight on a main deck",
    4: "Seaplane",
    "All Rows": "All groups (including those not displayed) in the selected category",
}

# Airframe inventory status codes (lower-case a and b also occur; o does not).
AIRCRAFT_STATUS = {
    "A": "capital lease",
    "B": "operating lease",
    "O": "owned",
    "a": "capital lease",
    "b": "operating lease",
}

# Airframe operating status codes (lower-case y occurs; n does not).
OPERATING_STATUS = {
    "Y": "Yes",
    "N": "No",
    "y": "Yes",
}

# Business model of each listed carrier code; any other code is "Other".
CARRIER_TYPES = {
    "Legacy": ("AA", "UA", "DL"),
    "Low-Cost": ("WN", "B6", "NK", "F9", "G4", "SY"),
    "Regional": ("OO", "YV"),
    "Regional Legacy": ("AS", "HA"),
    "Cargo": ("8C",),
}
