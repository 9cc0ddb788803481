SELECT * FROM attributed_leads
