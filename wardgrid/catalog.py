"""Fixed clinical vocabularies and limits used by the source adapters.

These values are the published rules of the hourly ICU benchmark dataset the
extraction produces, so they are stated here as plain data, in their
original order.
"""

from __future__ import annotations

# Item map of the timestamped source: itemid, harmonised variable (LEVEL2) and
# its finer label (LEVEL1).  Item codes from 200000 up are bedside-chart items,
# lower codes are lab items.  One code may appear under several variables.
ITEM_MAP_CSV = """\
itemid,LEVEL2,LEVEL1
220644,Alanine aminotransferase,Alanine aminotransferase
227456,Albumin,Albumin
225612,Alkaline phosphate,Alkaline phosphate
227073,Anion gap,Anion gap
220587,Asparate aminotransferase,Asparate aminotransferase
227443,Bicarbonate,Bicarbonate (serum)
225651,Bilirubin_direct,Bilirubin (conjugated)
225690,Bilirubin,Bilirubin (total)
225624,Blood urea nitrogen,Blood urea nitrogen
225667,Calcium ionized,Calcium ionized
220602,Chloride,Chloride (serum)
226536,Chloride,Chloride (whole blood)
220603,Cholesterol,Cholesterol
220615,Creatinine,Creatinine
224643,Diastolic blood pressure,Diastolic blood pressure (noninvasive)
220545,Hematocrit,Hematocrit (serum)
220228,Hemoglobin,Hemoglobin
225668,Lactic acid,Lactic acid
220635,Magnesium,Magnesium
224322,Mean blood pressure,Mean blood pressure (arterial)
220227,Oxygen saturation,Oxygen saturation (arterial)
226062,Partial pressure of carbon dioxide,Partial pressure of carbon dioxide
220235,Partial pressure of carbon dioxide,Partial pressure of carbon dioxide (arterial)
224695,Peak inspiratory pressure,Peak inspiratory pressure
223830,pH,pH (arterial)
220274,pH,pH (venous)
227457,Platelets,Platelets
224700,Positive end-expiratory pressure,Positive end-expiratory pressure (total)
220339,Positive end-expiratory pressure Set,Positive end-expiratory pressure Set
227464,Potassium,Potassium (whole blood)
227442,Potassium serum,Potassium (serum)
227467,Prothrombin time INR,Prothrombin time
227465,Prothrombin time PT,Prothrombin time
224689,Respiratory rate,Respiratory rate (spontaneous)
224422,Respiratory rate,Respiratory rate (spontaneous)
220645,Sodium,Sodium (serum)
226534,Sodium,Sodium (whole blood)
224167,Systolic blood pressure,Systolic blood pressure (noninvasive)
227243,Systolic blood pressure,Systolic blood pressure (noninvasive)
220546,White blood cell count,White blood cell count
220074,Central Venous Pressure,Central Venous Pressure
225677,Phosphorous,Phosphorous
227468,Fibrinogen,Fibrinogen
224696,Plateau Pressure,Plateau Pressure
224685,Tidal Volume Observed,Tidal Volume Observed
226627,Urine output,Urine output
50835,Albumin ascites,Albumin (ascites)
51046,Albumin pleural,Albumin (pleural)
51069,Albumin urine,Albumin (urine)
51006,Blood urea nitrogen,Blood urea nitrogen
51077,Calcium urine,Calcium (urine)
51078,Chloride urine,Chloride (urine)
50907,Cholesterol,Cholesterol (total)
50904,Cholesterol HDL,Cholesterol (HDL)
50905,Cholesterol LDL,Cholesterol (LDL)
50841,Creatinine ascites,Creatinine (ascites)
51032,Creatinine body fluid,Creatinine (body fluid)
51052,Creatinine pleural,Creatinine (pleural)
51082,Creatinine urine,Creatinine (urine)
51444,Eosinophils,Eosinophils
51347,Eosinophils,Eosinophils
51419,Eosinophils,Eosinophils
51114,Eosinophils,Eosinophils
51054,Lactate dehydrogenase pleural,Lactate dehydrogenase
51116,Lymphocytes ascites,Lymphocytes
51446,Lymphocytes pleural,Lymphocytes
51427,Lymphocytes body fluid,Lymphocytes
51375,Lymphocytes body fluid,Lymphocytes
51343,Lymphocytes atypical CSL,Lymphocytes (atypical)
51245,Lymphocytes percent,Lymphocytes (percent)
50960,Magnesium,Magnesium
51355,Monocytes CSL,Monocytes
50831,pH,pH
51491,pH urine,pH
51094,pH urine,pH
50970,Phosphate,Phosphate
50819,Positive end-expiratory pressure,Positive end-expiratory pressure
51493,Red blood cell count urine,Red blood cell count
51127,Red blood cell count ascites,Red blood cell count (ascites)
51362,Red blood cell count CSF,Red blood cell count (CSF)
51457,Red blood cell count pleural,Red blood cell count (pleural)
51002,Troponin-I,Troponin-I
51516,White blood cell count urine,White blood cell count
51102,Total Protein Urine,Total Protein Urine
50826,Tidal Volume Observed,Tidal Volume Observed
"""

# Antibiotic name fragments: a drug order counts as an antibiotic when its
# lower-cased name contains any of these substrings (listed as published,
# repeats included).
ANTIBIOTIC_SUBSTRINGS = (
    'adoxa',
    'ala-tet',
    'alodox',
    'amikacin',
    'amikin',
    'amoxicill',
    'amphotericin',
    'anidulafungin',
    'ancef',
    'clavulanate',
    'ampicillin',
    'augmentin',
    'avelox',
    'avidoxy',
    'azactam',
    'azithromycin',
    'aztreonam',
    'axetil',
    'bactocill',
    'bactrim',
    'bactroban',
    'bethkis',
    'biaxin',
    'bicillin',
    'cayston',
    'cefazolin',
    'cedax',
    'cefoxitin',
    'ceftazidime',
    'cefaclor',
    'cefadroxil',
    'cefdinir',
    'cefditoren',
    'cefepime',
    'cefotan',
    'cefotetan',
    'cefotaxime',
    'ceftaroline',
    'cefpodoxime',
    'cefpirome',
    'cefprozil',
    'ceftibuten',
    'ceftin',
    'ceftriaxone',
    'cefuroxime',
    'cephalexin',
    'cephalothin',
    'cephapririn',
    'chloramphenicol',
    'cipro',
    'ciprofloxacin',
    'claforan',
    'clarithromycin',
    'cleocin',
    'clindamycin',
    'cubicin',
    'dicloxacillin',
    'dirithromycin',
    'doryx',
    'doxycy',
    'duricef',
    'dynacin',
    'ery-tab',
    'eryped',
    'eryc',
    'erythrocin',
    'erythromycin',
    'factive',
    'flagyl',
    'fortaz',
    'furadantin',
    'garamycin',
    'gentamicin',
    'kanamycin',
    'keflex',
    'kefzol',
    'ketek',
    'levaquin',
    'levofloxacin',
    'lincocin',
    'linezolid',
    'macrobid',
    'macrodantin',
    'maxipime',
    'mefoxin',
    'metronidazole',
    'meropenem',
    'methicillin',
    'minocin',
    'minocycline',
    'monodox',
    'monurol',
    'morgidox',
    'moxatag',
    'moxifloxacin',
    'mupirocin',
    'myrac',
    'nafcillin',
    'neomycin',
    'nicazel doxy 30',
    'nitrofurantoin',
    'norfloxacin',
    'noroxin',
    'ocudox',
    'ofloxacin',
    'omnicef',
    'oracea',
    'oraxyl',
    'oxacillin',
    'pc pen vk',
    'pce dispertab',
    'panixine',
    'pediazole',
    'penicillin',
    'periostat',
    'pfizerpen',
    'piperacillin',
    'tazobactam',
    'primsol',
    'proquin',
    'raniclor',
    'rifadin',
    'rifampin',
    'rocephin',
    'smz-tmp',
    'septra',
    'septra ds',
    'septra',
    'solodyn',
    'spectracef',
    'streptomycin',
    'sulfadiazine',
    'sulfamethoxazole',
    'trimethoprim',
    'sulfatrim',
    'sulfisoxazole',
    'suprax',
    'synercid',
    'tazicef',
    'tetracycline',
    'timentin',
    'tobramycin',
    'trimethoprim',
    'unasyn',
    'vancocin',
    'vancomycin',
    'vantin',
    'vibativ',
    'vibra-tabs',
    'vibramycin',
    'zinacef',
    'zithromax',
    'zosyn',
    'zyvox',
)

# Culture specimen type (exact text) to one of fourteen culture-site columns.
CULTURE_SITE_MAP = {
    'WORM': 'cul_site13',
    'CORNEAL EYE SCRAPINGS': 'cul_site13',
    'PROSTHETIC JOINT FLUID': 'cul_site13',
    'Touch Prep/Sections': 'cul_site13',
    'Isolate': 'cul_site13',
    'Infection Control Yeast': 'cul_site13',
    'SCOTCH TAPE PREP/PADDLE': 'cul_site13',
    'ARTHROPOD': 'cul_site13',
    'RAPID RESPIRATORY VIRAL ANTIGEN TEST': 'cul_site2',
    'CHORIONIC VILLUS SAMPLE': 'cul_site13',
    'PERIPHERAL BLOOD LYMPHOCYTES': 'cul_site13',
    'EAR': 'cul_site13',
    'URINE,KIDNEY': 'cul_site11',
    'BRONCHIAL BRUSH': 'cul_site11',
    'BIOPSY': 'cul_site13',
    'NEOPLASTIC BLOOD': 'cul_site13',
    'AMNIOTIC FLUID': 'cul_site13',
    'EYE': 'cul_site13',
    'FOOT CULTURE': 'cul_site13',
    'ASPIRATE': 'cul_site13',
    'POSTMORTEM CULTURE': 'cul_site13',
    'DIALYSIS FLUID': 'cul_site13',
    'NAIL SCRAPINGS': 'cul_site13',
    'DIRECT ANTIGEN TEST FOR VARICELLA-ZOSTER VIRUS': 'cul_site10',
    'Direct Antigen Test for Herpes Simplex Virus Types 1 & 2': 'cul_site10',
    'SKIN SCRAPINGS': 'cul_site13',
    'FOREIGN BODY': 'cul_site13',
    'BILE': 'cul_site13',
    'BRONCHIAL WASHINGS': 'cul_site11',
    'Stem Cell - Blood Culture': 'cul_site13',
    'BONE MARROW': 'cul_site13',
    'Influenza A/B by DFA': 'cul_site13',
    'JOINT FLUID': 'cul_site13',
    'ABSCESS': 'cul_site13',
    'CATHETER OR LINE': 'cul_site13',
    'PLEURAL FLUID': 'cul_site13',
    'FLUID,OTHER': 'cul_site13',
    'BRONCHOALVEOLAR LAVAGE': 'cul_site11',
    'ANORECTAL/VAGINAL CULTURE': 'cul_site12',
    'Rapid Respiratory Viral Screen & Culture': 'cul_site2',
    'THROAT': 'cul_site2',
    'PERITONEAL FLUID': 'cul_site9',
    'Staph aureus Screen': 'cul_site7',
    'CSF;SPINAL FLUID': 'cul_site8',
    'VIRAL CULTURE': 'cul_site10',
    'TISSUE': 'cul_site6',
    'IMMUNOLOGY': 'cul_site5',
    'SPUTUM': 'cul_site4',
    'STOOL': 'cul_site3',
    'MRSA SCREEN': 'cul_site7',
    'SWAB': 'cul_site2',
    'SEROLOGY/BLOOD': 'cul_site0',
    'URINE': 'cul_site1',
    'BLOOD': 'cul_site0',
    'FLUID WOUND': 'cul_site13',
    'TRACHEAL ASPIRATE': 'cul_site11',
    'POST-MORTEM VIRAL CULTURE': 'cul_site13',
}

# The fourteen culture-site one-hot columns, always all present.
CULTURE_SITE_COLUMNS = tuple(f"cul_site{i}" for i in range(14))

# Upper plausibility bounds of hourly means, timestamped source, by variable.
OUTLIER_HIGH_TIMESTAMPED = {
    'so2': 100,
    'po2': 770,
    'pco2': 220,
    'ph': 10,
    'baseexcess': 100,
    'bicarbonate': 66,
    'totalco2': 80,
    'chloride': 200,
    'hemoglobin': 30,
    'hematocrit': 100,
    'calcium': 1.87,
    'temperature': 47,
    'potassium': 15,
    'sodium': 250,
    'lactate': 33,
    'glucose': 2200,
    'heart_rate': 390,
    'sbp': 375,
    'sbp_ni': 375,
    'mbp': 375,
    'mbp_ni': 375,
    'dbp': 375,
    'dbp_ni': 375,
    'resp_rate': 330,
    'wbc': 1100,
    'basophils': 8,
    'atypical_lymphocytes': 17,
    'nrbc': 143,
    'troponin_t': 24,
    'ck_mb': 700,
    'albumin': 60,
    'total_protein': 20,
    'aniongap': 55,
    'bun': 300,
    'calcium_chem': 28,
    'creatinine': 66,
    'fibrinogen': 1700,
    'inr': 15,
    'pt': 150,
    'ptt': 500,
    'mch': 46,
    'mchc': 43,
    'mcv': 140,
    'platelet': 2200,
    'rbc': 8,
    'rdw': 38,
    'alt': 11000,
    'ast': 22000,
    'alp': 4000,
    'amylase': 2800,
    'bilirubin_total': 66,
    'bilirubin_indirect': 66,
    'bilirubin_direct': 66,
    'ck_cpk': 10000,
    'ggt': 10000,
    'ld_ldh': 35000,
    'crp': 4000,
    'weight': 550,
    'uo': 2445,
    'Central Venous Pressure': 400,
    'Creatinine urine': 650,
    'Magnesium': 22,
    'Peak inspiratory pressure': 40,
    'Phosphate': 22,
    'Plateau Pressure': 61,
    'Positive end-expiratory pressure': 30,
    'Tidal Volume Observed': 2000,
    'Total Protein Urine': 7500,
    'White blood cell count urine': 750,
    'pH urine': 10,
}

# Lower plausibility bounds of hourly means, timestamped source.
OUTLIER_LOW_TIMESTAMPED = {
    'ph': 6.3,
    'baseexcess': -100,
    'temperature': 14.2,
    'lactate': 0.01,
    'uo': 0,
    'pH urine': 3,
    'basophils': 0,
    'eosinophils': 0,
    'lymphocytes': 0,
    'monocytes': 0,
    'neutrophils': 0,
    'bands': 0,
}

# Upper plausibility bounds of hourly means, offset source (its own names).
OUTLIER_HIGH_OFFSETS = {
    'spo2': 100,
    'pao2': 770,
    'paco2': 220,
    'pH': 10,
    'baseexcess': 100,
    'bicarbonate': 66,
    'TotalCO2': 80,
    'chloride': 200,
    'hemoglobin': 30,
    'hematocrit': 100,
    'temperature': 47,
    'potassium': 15,
    'sodium': 250,
    'lactate': 33,
    'glucose': 2200,
    'heartrate': 390,
    'ibp_systolic': 375,
    'ibp_diastolic': 375,
    'ibp_mean': 375,
    'nibp_systolic': 375,
    'nibp_diastolic': 375,
    'nibp_mean': 375,
    'RespiratoryRate': 330,
    'wbc': 1100,
    'basos': 8,
    'troponin_t': 24,
    'cpk_mb': 700,
    'albumin': 60,
    'total_protein': 20,
    'aniongap': 55,
    'BUN': 300,
    'calcium': 28,
    'creatinine': 66,
    'fibrinogen': 1700,
    'INR': 15,
    'pt': 150,
    'ptt': 500,
    'mch': 46,
    'mchc': 43,
    'mcv': 140,
    'platelets': 2200,
    'rbc': 8,
    'rdw': 38,
    'alt': 11000,
    'alp': 4000,
    'ast': 22000,
    'amylase': 2800,
    'bilirubin': 66,
    'cpk': 10000,
    'crp': 4000,
    'weight': 550,
    'urineoutput': 2445,
    'cvp': 400,
    'urine_creat': 650,
    'magnesium': 22,
    'phosphate': 22,
    'peep': 30,
    'tidal_vol_obs': 2000,
    'wbc_urine': 750,
    'pH urine': 10,
}

# Lower plausibility bounds of hourly means, offset source.
OUTLIER_LOW_OFFSETS = {
    'pH': 6.3,
    'temperature': 14.2,
    'baseexcess': -100,
    'pH urine': 3,
}

# Charlson comorbidity rules on ICD-9 codes, as published: for each flag, a
# list of (prefix length, test, values), where test 'in' compares the code's
# first characters with the listed values and 'between' with an inclusive
# lexical range.  The value '4471.' is kept exactly as published.
CHARLSON_ICD9_RULES = (
    ("myocardial_infarct", ((3, "in", ("410", "412")),)),
    ("congestive_heart_failure", ((3, "in", ("428",)),
                                  (6, "in", ("398.91", "402.01", "402.11", "402.91", "404.01", "404.03",
                                             "404.11", "404.13", "404.91", "404.93")),
                                  (5, "between", ("425.4", "425.9")))),
    ("peripheral_vascular_disease", ((3, "in", ("440", "441")),
                                     (5, "in", ("093.0", "437.3", "4471.", "557.1", "557.9", "V43.4")),
                                     (5, "between", ("443.1", "443.9")))),
    ("cerebrovascular_disease", ((3, "between", ("430", "438")), (6, "in", ("362.34",)))),
    ("dementia", ((3, "in", ("290",)), (5, "in", ("294.1", "331.2")))),
    ("chronic_pulmonary_disease", ((3, "between", ("490", "505")),
                                   (5, "in", ("416.8", "416.9", "506.4", "508.1", "508.8")))),
    ("rheumatic_disease", ((3, "in", ("725",)),
                           (5, "in", ("446.5", "710.0", "710.1", "710.2", "710.3", "710.4", "714.0", "714.1",
                                      "714.2", "714.8")))),
    ("peptic_ulcer_disease", ((3, "in", ("531", "532", "533", "534")),)),
    ("mild_liver_disease", ((3, "in", ("570", "571")),
                            (5, "in", ("070.6", "070.9", "573.3", "573.4", "573.8", "573.9", "V42.7")),
                            (6, "in", ("070.22", "070.23", "070.32", "070.33", "070.44", "070.54")))),
    ("diabetes_without_cc", ((5, "in", ("250.0", "250.1", "250.2", "250.3", "250.8", "250.9")),)),
    ("diabetes_with_cc", ((5, "in", ("250.4", "250.5", "250.6", "250.7")),)),
    ("paraplegia", ((3, "in", ("342", "343")),
                    (5, "in", ("334.1", "344.0", "344.1", "344.2", "344.3", "344.4", "344.5", "344.6", "344.9")))),
    ("renal_disease", ((3, "in", ("582", "585", "586", "V56")),
                       (5, "in", ("588.0", "V42.0", "V45.1")),
                       (5, "in", ("583.0", "583.1", "583.2", "583.3", "583.4", "583.5", "583.6", "583.7")),
                       (6, "in", ("403.01", "403.11", "403.91", "404.02", "404.03", "404.12", "404.13", "404.92",
                                  "404.93")))),
    ("malignant_cancer", ((3, "between", ("140", "172")), (5, "between", ("174.0", "195.8")),
                          (3, "between", ("200", "208")), (5, "in", ("238.6",)))),
    ("severe_liver_disease", ((5, "in", ("456.0", "456.1", "456.2")), (5, "between", ("572.2", "572.8")))),
    ("metastatic_solid_tumor", ((3, "in", ("196", "197", "198", "199")),)),
    ("aids", ((3, "in", ("042", "043", "044")),)),
)
