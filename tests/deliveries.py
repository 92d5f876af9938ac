"""Small synthetic input files for each feed, using the suppliers' original headers."""

WEATHER_HEADER = "time,tavg,tmin,tmax,prcp,wspd,pres,tsun,stationID\n"

LONG_FILE_NAMES = (
    "Ежемесячный отчёт по ценам и закупкам.csv",
    "x" * 300,
    "x" * 299 + "y",
)

LOOKUP_TABLES = {
    "weather_stations.csv": ",StationID,region\n0,00123,AA\n1,00123,BB\n2,00123,AA\n3,KXYZ0,ZZ\n",
    "state_regions.csv": "State,State Code,Region\nAaland,AA,North\nBeeland,BB,South\n",
    "risk_metrics.csv": (
        "Country,Province_State_,Date,Population,Inverse Risk Metric\n"
        "UNITED STATES,A,1/25/2021,1000.0,0.5\n"
        "UNITED STATES,B,2/1/2021,200.0,0.9\n"
        "UNITED STATES,A,3/1/2021,7.0,0.1\n"
    ),
    "series_labels.csv": (
        "entry_id,feed,series_code,series_label\n"
        "1,price,AAA,Alpha\n2,macro,G,Output\n3,matrix,x1,old\n4,matrix,kept,as before\n"
        '5,dated,A,"a, ""quoted""\nlabel"\n6,quarterly,A,Quarterly A\n'
    ),
}

_CASES = [
    ("A", f"2021-01-{25 + offset}", total)
    for offset, total in enumerate([10, 12, 15, 14, 20, 26, 33])
]
_CASES += [
    ("A", "2021-02-01", 41),
    ("b", "2021-01-30", 5),
    ("b", "2021-01-31", 9),
    ("b", "2021-02-01", 12),
]

RAW_FILES = {
    "weather/data2023-03-01/readings.csv": WEATHER_HEADER
    + "2023-01-01,10,,,1,,,,00123\n2023-01-01,14,,,,,,,00123\n2023-01-01,0,,,3,,,,KXYZ0\n"
    "2023-01-01,,,,,,,,99999\n2023-02-01,5,,,,,,,00123\n",
    "epidemic/2021-02-02/covidcases_us.csv": "Country_Region,Province_State,Date,Confirmed,Deaths\n"
    + "".join(f"US,{state},{date},{total},0\n" for state, date, total in _CASES),
    "epidemic/2021-02-02/vaccinedata_us.csv": (
        "Date,Country_Region,Province_State,People_at_least_one_dose,People_fully_vaccinated\n"
        "2021-01-30,US,A,100,40\n2021-01-31,US,A,,50\n2021-01-31,US,b,50,\n"
    ),
    "epidemic/2021-02-02/readme.csv": "note\nneither kind\n",
    "matrix/2022-04-05/outlook.csv": (
        "Mnemonic,New Mnemonic,Short Label,2022-01-01,2022-02-01,2022-03-01,2022-04-01\n"
        "m1,x1,one,3,0,1,\nm2,x2,two,4,0,1,\nm3,x3,three,0,3,,\n"
        "m4,x4,four,12,4,1,\nm5,x5,five,,1,1,\nm6,x3,three-bis,9,9,9,\n"
    ),
    "matrix/2022-04-05/zz Pricing and Purchasing.csv": "New Mnemonic,1/1/2022,2/1/2022\nx2,7,8\n",
    "price/2023-03-02/watchlist.csv": (
        "Date,colname,open,close\n"
        "2023-01-03,AAA,10,12\n2023-01-03,B.X,,\n2023-01-04,AAA,20,22\n2023-01-04,B.X,,5\n2023-03-01,AAA,30,32\n"
    ),
    "macro/2020-05-01/G.csv": "DATE,G\n2020-01-01,100\n2020-04-01,90\n",
    "macro/2020-05-01/U.csv": "U,DATE\n3.5,2020-01-01\n3.6,2020-02-01\n",
    "dated/2020-03-01/a.csv": "Date,A\n2020-02-29,1\n,4\n2020-01-31,2\n2020-01-15,3\n",
    "quarterly/2011-01-01/a.csv": "date,A\n2010Q4,1\n2010Q1,2\n2010-05-20,3\n",
    "search/first.csv": ",week_start_date,Category,google_trends\n0,2023-01-22,tools,10\n1,2023-01-29,tools,20\n",
    "search/second.csv": ",Category,week_start_date,google_trends\n0,tools,2023-01-22,10\n5,tools,2023-01-29,20\n",
    "web/2023-02-01/conversion_dashboard.csv": (
        "Domains,Time Period,Segment,Visits\n"
        "shop.example,2023-01-01,Tools,7\nshop.example,2023-01-01,Garden,9\nGroup Average,2023-01-01,,8\n"
    ),
    "web/2023-02-01/totaltraffic_sources.csv": (
        "Domain,Time Period,Channel Traffic\n"
        'shop.example,2023-01-01,"<5,000.00"\nshop.example,2023-01-01,"<5,000.00"\nshop.example,2023-01-01,10000\n'
    ),
}

DELIVERIES = LOOKUP_TABLES | {
    f"raw-data/{name}": text for name, text in RAW_FILES.items()
}
