"""Reports, audits and loads over payers, patients, organizations, encounters and procedures."""
