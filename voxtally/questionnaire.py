"""Questionnaire columns, rating scales and answer categories.

Operators use these as defaults and accept other columns and mappings as arguments.
"""

# Maps each short column name to its CSV header, in file order.
HEADERS = {
    "i": "ID",
    "sect": "Sector",
    "over_sati_with": "Overall Satisfaction with Customer Service in Sector",
    "comp_with_whic": "Companies with Which Business Was Conducted in the Last 12 Months",
    "comp_inte_with": "Company Interacted with Most Often",
    "trus_exte_of": "Trust (Extent of Satisfaction)",
    "prof_exte_of": "Professionalism (Extent of Satisfaction)",
    "bran_bran_outl": "Branches, Branding & Outlook (Extent of Satisfaction)",
    "comp_exte_of": "Competence (Extent of Satisfaction)",
    "ease_of_doin": "Ease of Doing Business (Extent of Satisfaction)",
    "proc_and_proc": "Processes and Procedures (Extent of Satisfaction)",
    "cust_focu_inno": "Customer-focused Innovations (Extent of Satisfaction)",
    "enga_with_cust": "Engagement with Customers (Extent of Satisfaction)",
    "orde_of_impo": "Order of Importance (OOI) - Trust",
    "orde_of_impo_1": "Order of Importance (OOI) - Professionalism",
    "orde_of_impo_2": "Order of Importance (OOI) - Branches, Branding & Outlook",
    "orde_of_impo_3": "Order of Importance (OOI) - Competence",
    "orde_of_impo_4": "Order of Importance (OOI) - Ease of Doing Business",
    "orde_of_impo_5": "Order of Importance (OOI) - Processes and Procedures",
    "orde_of_impo_6": "Order of Importance (OOI) - Customer-focused Innovations",
    "orde_of_impo_7": "Order of Importance (OOI) - Engagement with Customers",
    "impr_on_cust": "Impressions on Customer Service",
    "pref_of_serv": "Preference of Service",
    "sati_diss": "Satisfied/Dissatisfied",
    "like_to_reco": "Likely to Recommend",
    "mean_of_inte": "Means of Interaction",
    "chan_of_inte": "Channels of Interaction",
    "gend": "Gender",
    "ag": "Age",
    "regi": "Region",
    "high_educ": "Highest Education",
    "inco": "Income",
    "nati": "Nationality",
    "awar_of_surv": "Awareness of Survey",
}
ANSWER_COLUMNS = tuple(HEADERS)

# Column names by role.
ROW_NO = "row_no"
RESPONSE_ID = "i"
SECTOR_CODE = "sect"
COMPANY = "comp_inte_with"
COMPANIES_USED = "comp_with_whic"
OVERALL_SATISFACTION = "over_sati_with"
COMMENT = "impr_on_cust"
SENTIMENT = "impr_on_cust_sentiment"
RECOMMENDATION = "like_to_reco"
CHANNELS = "chan_of_inte"
GENDER = "gend"
AGE = "ag"
REGION = "regi"
INCOME = "inco"
TIMESTAMPS = ("submitted_at", "loaded_at")
CLOSED_QUESTIONS = (
    "pref_of_serv",
    "sati_diss",
    "mean_of_inte",
    "gend",
    "high_educ",
    "nati",
    "awar_of_surv",
)

# Maps each service attribute's rating column to the importance column used as its weight.
ATTRIBUTE_PAIRS = {
    "trus_exte_of": "orde_of_impo",
    "prof_exte_of": "orde_of_impo_1",
    "bran_bran_outl": "orde_of_impo_2",
    "comp_exte_of": "orde_of_impo_3",
    "ease_of_doin": "orde_of_impo_4",
    "proc_and_proc": "orde_of_impo_5",
    "cust_focu_inno": "orde_of_impo_6",
    "enga_with_cust": "orde_of_impo_7",
}
RATINGS = tuple(ATTRIBUTE_PAIRS)
IMPORTANCES = tuple(ATTRIBUTE_PAIRS.values())
SATISFACTIONS = (OVERALL_SATISFACTION, *RATINGS)

# Scales run from 1 to these values.
RATING_MAX = 7
IMPORTANCE_MAX = 8
SCALE_MAX_BY_COLUMN = dict.fromkeys(SATISFACTIONS, RATING_MAX) | dict.fromkeys(
    IMPORTANCES, IMPORTANCE_MAX
)

NUMERIC_COLUMNS = (RESPONSE_ID, SECTOR_CODE, *SCALE_MAX_BY_COLUMN)
REQUIRED_COLUMNS = (
    RESPONSE_ID,
    SECTOR_CODE,
    COMPANY,
    *RATINGS,
    *IMPORTANCES,
    COMMENT,
    RECOMMENDATION,
    CHANNELS,
    AGE,
    REGION,
    INCOME,
)

# Maps age bands to life stages.
AGE_CATEGORIES = {
    "Below 18": "Youth",
    "18-24": "Young Adults",
    "25-29": "Early Career",
    "30-34": "Mid-Level Professionals",
    "35-39": "Mid-Career",
    "40-49": "Experienced Professionals",
    "50-59": "Senior Professionals",
    "60+": "Seniors",
}

# Maps income bands to socioeconomic categories. Bands overlap, so they are matched by label.
INCOME_CATEGORIES = {
    "Unemployed/No Earning As At Now": "No Income / Not Earning",
    "Student/Dependent": "No Income / Not Earning",
    "N20,000 - N30,000": "Low Income",
    "N31,000 - N40,000": "Low Income",
    "N41,000 - N60,000": "Low Income",
    "N60,000 - N79,000": "Lower-Middle Income",
    "N61,000 - N79,000": "Lower-Middle Income",
    "N80,000 - N99,000": "Lower-Middle Income",
    "N100,000 - N150,000": "Lower-Middle Income",
    "N151,000 - N199,000": "Middle-High Income",
    "N200,000 - N300,000": "Middle-High Income",
    "N300,000 - N500,000": "Middle-High Income",
    "N500,000 - N1m": "High Income",
    "Above N1m": "High Income",
    "Business Person/Income Not Fixed": "Income not fixed",
}
UNKNOWN = "Unknown"

# Maps sector codes to sector names.
SECTOR_NAMES = {
    1: "BANKING",
    2: "TELECOMMUNICATIONS",
    3: "INSURANCE",
    4: "HEALTHCARE",
    5: "TRANSPORTATION",
    6: "POWER",
    7: "E-COMMERCE",
    8: "PUBLIC SECTOR",
    9: "HOSPITALITY",
    632: "REAL ESTATE",
    633: "EDUCATION",
    634: "SPORTS/ ENTERTAINMENT",
}
