"""Two small synthetic feeds with data quality issues, and their hand-computed expected tables."""

from datetime import date

from tallyhouse.sources.feeds import LABEL_COLUMNS

NATIONAL_CSV = """\
Date_reported,Country_code,Country,WHO_region,New_cases,Cumulative_cases,New_deaths,\
Cumulative_deaths
12/31/2020,GT,Guatemala,AMRO,5,100,1,10
1/2/2021,GT,Guatemala,AMRO,20,130,3,15
01/01/2021,GT,Guatemala,AMRO,10,110,2,12
1/1/2021,GT,Guatemala,AMRO,99,999,9,99
1/3/2021,GT,Guatemala,AMRO,-4,126,0,15
1/3/2021,GT,Guatemala,AMRO,7,137,1,16
1/4/2021,GT,Guatemala,AMRO,0,137,0,16
2021-01-05,GT,Guatemala,AMRO,1,138,0,16
2/30/2021,GT,Guatemala,AMRO,1,139,0,16
1/6/2021,GT,Guatemala,AMRO,abc,140,0,16
1/1/2021,MX,Mexico,AMRO,500,5000,,500
1/1/2021,NA,Namibia,AFRO,3,30,0,1
"""

MUNICIPAL_CSV = """\
departamento,codigo_departamento,municipio,codigo_municipio,poblacion,12/31/2020,1/1/2021,\
1/2/2021,1/3/2021
Guatemala,1,Guatemala,101,1000,9,1,2,n/a
Guatemala,1,Mixco,108,500,9,0,-1,NA
Guatemala,1,Mixco,108,500,9,7,7,7
Guatemala,2,Amatitlán,114,150,9,5,5,5
Petén,17,Flores,1701,40,9,1,0,1
Sololá,7,Panajachel,710,15,9,0,1,2
Petén,17,San-José,1702,7,9,4,4,4
Sololá,7,Nahualá,705,-75,9,4,4,4
Sin datos,99,Sin datos,9999,0,9,3,3,3
"""

DEPARTMENT_ROWS = [(1, "GUATEMALA"), (7, "SOLOLÁ"), (17, "PETÉN")]
MUNICIPALITY_ROWS = [
    (101, "GUATEMALA", 1, 1000),
    (108, "MIXCO", 1, 500),
    (710, "PANAJACHEL", 7, 15),
    (1701, "FLORES", 17, 40),
]
DEATH_ROWS = [
    (1, 101, date(2021, 1, 1), 1),
    (2, 108, date(2021, 1, 1), 0),
    (3, 710, date(2021, 1, 1), 0),
    (4, 1701, date(2021, 1, 1), 1),
    (5, 101, date(2021, 1, 2), 2),
    (6, 710, date(2021, 1, 2), 1),
    (7, 1701, date(2021, 1, 2), 0),
    (8, 710, date(2021, 1, 3), 2),
    (9, 1701, date(2021, 1, 3), 1),
]
# Two more candidate dates are excluded because the capital has no rows for them.
SUMMARY_ROWS = [
    (1, date(2021, 1, 1), 10, 110, 2, 12, 1, 1),
    (2, date(2021, 1, 2), 20, 130, 3, 15, 2, 1),
]
TABLE_ROWS = [DEPARTMENT_ROWS, MUNICIPALITY_ROWS, DEATH_ROWS, SUMMARY_ROWS]


def build_sheet_schema(*day_columns: str) -> str:
    return ", ".join(
        [
            "line_no bigint",
            *(f"`{name}` string" for name in (*LABEL_COLUMNS, *day_columns)),
        ]
    )
